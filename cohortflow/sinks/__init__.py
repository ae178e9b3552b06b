"""Delivery of the outputs: ordered rows, CSV lines, saved tables and files."""
