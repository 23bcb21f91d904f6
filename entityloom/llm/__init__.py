"""Operators for preparing training text: deduplication, scoring, token files, packing, search and mixing."""
