"""Column expressions: time keys, metric-line parsing and specification-record parsing."""
