"""Readers for the tables and logs the jobs consume, in batch and as streams."""
