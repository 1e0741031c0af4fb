"""Column expressions: CSV fields, dates, money and text."""
