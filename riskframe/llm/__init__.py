"""Preparation of language-model training text: cleaning, deduplication, scoring, mixing."""
