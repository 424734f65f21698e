"""Operators on DataFrames that the reports and loads are built from."""
