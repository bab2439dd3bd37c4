"""Ingestion, derived table maintenance and audits for a topic of `name,integer` messages."""
