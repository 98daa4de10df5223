"""The four dashboard cards, their slices and trends, and the underlying data marts."""
