"""Reusable DataFrame operators: ordering, top-k, joins and folds."""
