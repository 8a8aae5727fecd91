"""Readers for raw files and landing tables."""
