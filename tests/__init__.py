"""Tests for the rillwork library."""
