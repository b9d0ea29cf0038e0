"""Preparing text corpora for training language models: filters, deduplication, mixing, encoding.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies
them to whole tables.
"""
