"""Queries that run a streaming job until it has processed all available input."""
