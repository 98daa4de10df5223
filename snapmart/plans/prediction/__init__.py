"""Predictive models for programme approval."""
