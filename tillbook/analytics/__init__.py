"""Sales, customer, inventory and market basket analytics."""
