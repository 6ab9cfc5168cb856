"""Batch jobs that take DataFrames and an output path, and publish results for downstream jobs and users."""
