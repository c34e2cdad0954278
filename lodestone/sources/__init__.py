"""Readers and parsers from raw text to typed DataFrames."""
