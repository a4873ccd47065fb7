"""Preparation of language-model training text: filtering, deduplication, tokenization and packing."""
