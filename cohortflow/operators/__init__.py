"""The extract's operators: pure functions from DataFrames to DataFrames."""
