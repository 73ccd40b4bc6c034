"""Whole jobs: each function reads the tables from a folder and returns a DataFrame."""
