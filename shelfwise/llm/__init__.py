"""Preparation of text and vectors for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame
that keeps its own general interface.  ``jobs`` applies them to the tables
under a folder.  Nothing else in the library imports this package.
"""
