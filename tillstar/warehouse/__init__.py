"""End-to-end batch pipeline, from the landing folder to the dashboard tables."""
