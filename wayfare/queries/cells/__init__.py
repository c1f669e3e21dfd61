"""Queries on the traveller table: reads, writes, deletes and maintenance."""
