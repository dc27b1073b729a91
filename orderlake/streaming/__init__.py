"""Structured Streaming: the item fact, the customer dimension and the metrics kept up to date."""
