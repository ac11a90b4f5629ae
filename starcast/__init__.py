"""Starcast: predict user star ratings for businesses with Spark."""

__version__ = "0.1.0"
