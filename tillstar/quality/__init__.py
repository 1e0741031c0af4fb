"""Data quality checks for files, feeds and the data mart. Issues are reported, not fixed."""
