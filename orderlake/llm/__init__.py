"""Operators that prepare text for training language models.

Each module holds one operator with its own interface and the query that applies
it to a whole table. Nothing outside this package imports it.
"""
