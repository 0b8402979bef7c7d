"""Tillbook: a retail order data warehouse on PySpark, from CSV exports to tested gold tables."""

__version__ = "0.1.0"
