"""Spark ML models trained on the pivoted attributes."""
