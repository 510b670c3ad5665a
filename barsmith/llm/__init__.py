"""Preparation of text for language-model training: deduplication, filtering, counting and packing."""
