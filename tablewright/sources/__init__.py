"""Readers and writers for input tables, spec files, datasets and stored tables."""
