"""Monitoring of log growth and key skew."""
