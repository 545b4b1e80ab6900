"""Incremental sales and weather analytics for a food-truck chain, built on PySpark."""

__version__ = "0.1.0"
