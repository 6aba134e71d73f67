"""Operators that prepare text for training language models: search, filtering, deduplication, tokens."""
