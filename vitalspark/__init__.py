"""Ingest, store and analyse population-scale fitness wearable data with PySpark."""

__version__ = "0.2.0"
