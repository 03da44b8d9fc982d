"""Reusable distributed operators: each takes DataFrames and returns a DataFrame."""
