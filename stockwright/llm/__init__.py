"""Operators that turn a text corpus into training data for language models.

Each operator documents its required input columns, usually `doc_id` and `text`. Extra columns may
have any name and are either dropped or passed through. An output column overwrites an input column
of the same name. Nothing else in the library imports this package.
"""
