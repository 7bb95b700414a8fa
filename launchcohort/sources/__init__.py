"""Readers for the stored tables and the landed report data."""
