"""Corpus preparation for language-model training: filtering, deduplication, scans and encoding.

Each module holds one operator. Operators take DataFrames and return DataFrames; the
functions in ``queries`` apply them to the stored tables of a data folder.
"""
