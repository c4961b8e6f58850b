"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames of documents, pages or vectors.
Nothing else in ``streamlens`` imports this subpackage.
"""
