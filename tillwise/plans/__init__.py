"""Whole batch jobs, each returning its result as a DataFrame."""
