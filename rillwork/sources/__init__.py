"""Data sources: declared input tables, file and message streams, and small bounded sources."""
