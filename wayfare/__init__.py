"""Flight-search preferences, fare history and versioned cell tables on PySpark."""

__version__ = "0.1.0"
