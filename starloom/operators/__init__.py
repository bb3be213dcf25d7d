"""Reusable DataFrame operators: distributed dense numbering, per-group ranking, connected components."""
