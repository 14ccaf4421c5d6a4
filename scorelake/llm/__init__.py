"""Preparation of text corpora for language-model training: deduplication,
filtering, language tagging, sanitising, mixing and packing."""
