"""Whole extract runs composed from the operators."""
