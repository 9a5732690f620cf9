"""Shuffle volume tests with automatic broadcast joins disabled."""
