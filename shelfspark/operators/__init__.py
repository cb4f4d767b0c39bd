"""The shop's jobs as functions from tables to DataFrames."""
