"""Readers that turn landed files and source tables into DataFrames."""
