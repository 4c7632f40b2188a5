"""Customer, product, territory and market basket analytics, computed without approximation."""
