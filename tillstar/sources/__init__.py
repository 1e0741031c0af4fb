"""Data sources: file layouts, landed feeds, CSV files and shared scratch storage."""
