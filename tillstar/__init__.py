"""Tillstar: a retail sales mart on PySpark, from raw CSV files to dashboard tables."""

__version__ = "0.2.0"
