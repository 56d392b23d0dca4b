"""Corpus preparation for language models: scoring, filtering, deduplication, extraction, tokenising."""
