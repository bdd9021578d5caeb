"""Operators that prepare training text: cleaning, deduplication, search, tokens and archives."""
