"""Readers for stored tables, provider directories and landing tables."""
