"""Operators that prepare text corpora for language-model training.

Each module holds one operator: DataFrame in, DataFrame out.  ``jobs`` applies them to
the landed tables.  Nothing outside this subpackage depends on it.
"""
