"""Spark ML models trained on fills and market text."""
