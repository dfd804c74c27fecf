"""Operators that prepare training text: deduplication, quality and language
models, mixing, packing and vector search.

Every operator takes DataFrames and returns a DataFrame; ``queries`` applies
each one to the tables of a folder.  Nothing else in the library imports this
subpackage.
"""
