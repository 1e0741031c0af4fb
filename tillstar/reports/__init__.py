"""Sales, customer, product and operations reports."""
