"""Keeping the observations up to date while facts arrive as a stream."""
