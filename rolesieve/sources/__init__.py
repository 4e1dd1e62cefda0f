"""Readers and writers for input tables, delivery folders, CSV files and published outputs."""
