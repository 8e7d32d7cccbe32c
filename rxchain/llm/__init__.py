"""Operators that prepare text for training language models, and their queries.

Each module holds one operator on DataFrames. They take a table with a text
column, work on whole texts and keep every row: what they decide is returned in
columns, and dropping rows is left to the caller.
"""
