"""Domain-independent distributed operators: ranking, quantiles, joins and co-occurrence counts."""
