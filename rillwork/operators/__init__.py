"""Generic DataFrame transformations, independent of specific tables and paths."""
