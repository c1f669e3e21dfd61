"""Data quality and demand queries on the search log."""
