"""Reusable DataFrame operators: counts, joins, ranking, ordinals and merges."""
