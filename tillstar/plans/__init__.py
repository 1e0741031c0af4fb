"""Star schema tables, insert-only merges and surrogate keys."""
