"""Readers of source tables."""
