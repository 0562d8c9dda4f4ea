"""Read source exports and conform them to a common staging schema."""
