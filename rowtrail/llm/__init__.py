"""Operators that prepare text corpora for training language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Unless documented otherwise, an
operator preserves all input rows and columns and adds its output columns, replacing any with the
same name. Text is never truncated, and null text is treated as an empty string.
"""
