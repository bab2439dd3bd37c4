"""Tests for the corpus operators. All texts in these tests are synthetic."""
