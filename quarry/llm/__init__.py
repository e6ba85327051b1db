"""Operators that prepare text corpora for training language models:
cleaning, deduplication, scoring, mixing, sharding and packing."""
