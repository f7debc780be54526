"""Operators for run requests, logs and outcomes."""
