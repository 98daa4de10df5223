"""Staging log maintenance: capture new and changed records, and compact old versions."""
