"""Ledger reports. Each report takes one or more DataFrames and returns a DataFrame."""
