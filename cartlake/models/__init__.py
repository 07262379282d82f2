"""Predictive and clustering models trained on historical marketplace data."""
