"""DataFrame operators: dimensions, enrichment joins, aggregates and reports."""
