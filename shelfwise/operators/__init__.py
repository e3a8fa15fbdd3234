"""Reports and their building blocks, as functions from DataFrames to DataFrames."""
