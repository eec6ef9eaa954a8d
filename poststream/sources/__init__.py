"""Readers for tables, archives, topics and keyed tables."""
