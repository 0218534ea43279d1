"""Readers of landed tables, raw concatenated-JSON files and lookup CSVs."""
