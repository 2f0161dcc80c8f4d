"""Readers and writers for landed files and stored tables."""
