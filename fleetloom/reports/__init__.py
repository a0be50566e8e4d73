"""Data quality checks and analyses. Each takes input tables as DataFrames and returns a DataFrame."""
