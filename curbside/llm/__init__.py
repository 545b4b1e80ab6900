"""Operators that turn a text corpus into training data for language models.

Each operator takes a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise,
it preserves all input rows and columns and adds its output columns, overwriting any input column
of the same name. Nothing else in the library depends on this package.
"""
