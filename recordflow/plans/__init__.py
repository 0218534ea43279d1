"""Pipelines over the stored tables: warehouse, loads, backfills and quarantine."""
