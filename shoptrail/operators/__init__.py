"""Operators shared by all jobs: decoding, timelines, paths, touchpoints and rankings."""
