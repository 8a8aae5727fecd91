"""Batch jobs that take DataFrames and output locations and produce DataFrames or reports."""
