"""Operators that prepare training text for language models.

Each module holds one operator over plain DataFrames; ``queries`` applies them
to the tables of a data folder.  Nothing outside this package imports it.
"""
