"""Operators that transform DataFrames or fit models, independent of table names and paths."""
