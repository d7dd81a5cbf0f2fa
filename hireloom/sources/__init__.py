"""Readers and writers: input tables, CSV, JSON arrays, document folders, keyed tables."""
