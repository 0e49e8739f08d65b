"""Readers and writers for the raw log, typed tables, reports, scratch space and persisted state."""
