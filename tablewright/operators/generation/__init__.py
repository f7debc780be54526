"""Generate rows from validated specs."""
