"""Corpus preprocessing for LLM training: filtering, deduplication, search and tokenization.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` (an integer) and ``text``
columns. Nothing else in the library depends on this package.
"""
