"""Building blocks: deduplication, joins and profiling."""
