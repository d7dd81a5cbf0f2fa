"""Spark jobs that prepare interview training data, company profiles and résumé tables."""

__version__ = "0.1.0"
