"""Structured Streaming jobs that keep the tables current as feed files arrive."""
