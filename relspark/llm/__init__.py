"""Operators for preparing training text: search, near and exact repeats, token ids, scoring, filtering, packing."""
