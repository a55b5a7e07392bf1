"""Operators of the engine: pure functions from store DataFrames to results."""
