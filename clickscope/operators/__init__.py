"""Reusable DataFrame operators: filters, joins, aggregates, rankings, skew handling, sinks."""
