"""Batch jobs that build and incrementally maintain stored tables."""
