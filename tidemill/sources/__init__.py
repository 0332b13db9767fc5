"""Readers and writers for input datasets, tables, text files and object storage."""
