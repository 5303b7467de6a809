"""Readers and writers for input tables, CSV files and the warehouse that the jobs maintain."""
