"""Profiling of source tables, used to generate synthetic tables that resemble them."""
