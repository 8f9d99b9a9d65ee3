"""Reusable DataFrame operators: ranking, joins, windows, models, graph hops."""
