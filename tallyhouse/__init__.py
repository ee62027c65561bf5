"""Cumulative tables, SCD Type 2 history tables and activity analytics on PySpark."""

__version__ = "0.2.0"
