"""Table-level operators: legs, calls, measures, lookups, enrichment, validation, reports."""
