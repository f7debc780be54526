"""End-to-end jobs that chain operators, save datasets and record the outcomes."""
