"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents and returns DataFrames. `queries` applies them to a directory of
source tables. No other `snagmill` package imports this one.
"""
