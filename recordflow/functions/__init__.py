"""Column functions: quality rules, normalisation, strict parsing and keyed pseudonyms."""
