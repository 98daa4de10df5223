"""Temporal queries: validity intervals, point-in-time states and changes between versions."""
