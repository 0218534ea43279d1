"""DataFrame-to-DataFrame operators: quality gate, transforms, merges, reports, sketches."""
