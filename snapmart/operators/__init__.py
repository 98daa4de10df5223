"""Reusable DataFrame transformations, designed for skewed input where one key holds a third of the rows."""
