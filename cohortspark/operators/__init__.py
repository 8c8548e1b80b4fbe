"""Operators: functions from a Catalog (or DataFrames) to a DataFrame."""
