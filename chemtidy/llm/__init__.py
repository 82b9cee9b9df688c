"""Preparation of language-model training data: packing, mixing, deduplication, quality, retrieval and web archives."""
