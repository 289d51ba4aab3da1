"""Queries and jobs over a data folder: each reads the landed tables it needs."""
