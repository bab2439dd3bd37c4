"""Restartable streaming jobs and stateful operators that persist state across micro-batches."""
