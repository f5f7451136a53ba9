"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, each takes a DataFrame with an integer ``doc_id`` and a ``text``
column. Ids may be duplicated or null, and other columns may have any name.
"""
