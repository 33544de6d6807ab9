"""Operators that turn a raw crawl into language-model training data.

Each module holds one operator: a function from DataFrames to a DataFrame, usable on any
table with the documented columns. ``jobs`` applies them to a delivery folder.
"""
