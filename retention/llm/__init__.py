"""Corpus operators for language-model training data: cleaning, deduplication, tokenizing, packing and search.

Each module holds one operator with its own DataFrame interface; ``jobs`` applies them to whole tables.
"""
