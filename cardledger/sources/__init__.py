"""Readers of feeds, list files and tables, and the versioned table store."""
