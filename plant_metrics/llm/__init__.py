"""Preparation of training text: packing, deduplication, filtering, tokenizing, search, sharding."""
