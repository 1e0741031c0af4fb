"""Tables for changes the insert-only star schema ignores: corrections, history and late data."""
