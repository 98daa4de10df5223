"""Shared test helpers: table builders, result assertions and pure Python reference implementations of the jobs."""
