"""Frequency rules over user actions."""
