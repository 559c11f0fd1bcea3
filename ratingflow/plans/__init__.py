"""The queries, as functions from DataFrames to lazy DataFrames."""
