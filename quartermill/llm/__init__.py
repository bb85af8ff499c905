"""Corpus preprocessing for language model training: scoring, filtering, deduplication, tokenisation and packing.

Operators take a DataFrame with ``doc_id`` (long) and ``text`` (string) columns. Both are nullable and may contain
duplicates. Spark handles partitioning and shuffling; tasks process bounded batches with NumPy.
"""
