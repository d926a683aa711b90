"""Preparation of text collections for language-model training: filters,
deduplication, scoring, mixing and sharding of a ``documents`` table."""
