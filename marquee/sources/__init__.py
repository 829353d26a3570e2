"""Readers and writers for the raw tables, logs and stored outputs."""
