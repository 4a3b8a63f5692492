"""Relational operators: projections, joins, aggregates, windows, sets, nested data."""
