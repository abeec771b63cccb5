"""Column expressions: predicates, zones, text and time helpers, stages, labels."""
