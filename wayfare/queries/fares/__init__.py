"""Queries on fare snapshots: ingestion and price analysis."""
