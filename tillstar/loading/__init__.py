"""Load CSV files into typed raw tables and quarantine invalid records."""
