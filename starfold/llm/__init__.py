"""Operators for preparing text corpora: deduplication, mixing, tokens, pages, languages, vectors."""
