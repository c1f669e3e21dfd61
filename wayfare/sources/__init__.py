"""Data sources and sinks: declared inputs and published tables."""
