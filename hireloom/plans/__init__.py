"""Batch jobs and reports that transform input DataFrames into results and output folders."""
