"""Preparation of text corpora for language-model training.

Each module holds one operation on DataFrames of documents, conversations or
vectors; ``queries`` applies them to a folder of tables.  ``words``,
``components`` and ``frames`` are helpers that the operations share.
"""
