"""Readers and writers for input tables, document folders and the output store."""
