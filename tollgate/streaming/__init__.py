"""Structured Streaming jobs over the policy message log."""
