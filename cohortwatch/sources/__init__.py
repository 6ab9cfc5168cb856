"""Readers and writers for input tables, CSV files, JSON reports and published job outputs."""
