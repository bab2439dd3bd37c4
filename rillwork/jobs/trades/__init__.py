"""Jobs that analyze trade sequences per account."""
