"""Preparation of large text corpora for training: quality, deduplication, mixing, tokens and packing.

Texts are handled in columnar batches: a task receives an Arrow array of texts, and the helpers of
:mod:`lakecart.llm.words` find and hash all its words with array operations.
"""
