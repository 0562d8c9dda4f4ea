"""LLM training data preparation: archives, text extraction, filtering, deduplication, scoring and sequence packing.

Nothing else in the library imports this package.
"""
