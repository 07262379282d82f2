"""Marketplace order analytics on Spark: raw, bronze, silver and gold layers and the jobs around them."""

__version__ = "0.1.0"
