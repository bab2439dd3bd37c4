"""Query plan utilities shared by operators: hot-key splitting, ordered scans and checkpointing."""
