"""Tests for the corpus operators. All texts and URLs here are synthetic test data."""
