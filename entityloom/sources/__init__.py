"""Readers for landed tables, records, files and webhook bodies."""
