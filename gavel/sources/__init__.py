"""Readers for landed pages and stored tables."""
