"""Football match analytics on Spark: ingest, form features, expected-goals models and match odds."""

__version__ = "0.1.0"
