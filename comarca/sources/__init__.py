"""Readers for messy delimited text from source files or landing tables."""
