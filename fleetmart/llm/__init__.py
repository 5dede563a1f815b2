"""Operators that prepare text for training language models.

Every operator takes a DataFrame, names its columns by parameter and returns a
DataFrame; ``jobs`` applies them to the corpus tables.
"""
