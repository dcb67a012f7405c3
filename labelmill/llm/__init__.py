"""Operators that prepare a text corpus for language model training. Nothing else in the library depends on them.

Unless documented otherwise, an operator takes documents with an integer ``doc_id`` and a ``text``, treats null text as
empty, returns one row per input row, and preserves all other columns except those that collide with its output columns.
"""
