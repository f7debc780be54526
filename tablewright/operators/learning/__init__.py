"""Models trained on real tables and run history."""
