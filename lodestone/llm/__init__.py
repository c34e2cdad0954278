"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a base folder. Nothing else in the library imports this package.
"""
