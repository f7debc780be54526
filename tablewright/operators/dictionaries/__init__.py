"""Importing and updating data dictionaries, and converting them to specs."""
