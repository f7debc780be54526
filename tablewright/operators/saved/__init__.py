"""Read and audit CSV and JSON files that were saved without validation."""
