"""Relational building blocks. Each takes DataFrames and column names and
returns a DataFrame; none collects data to the driver."""
