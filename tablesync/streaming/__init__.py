"""Structured Streaming jobs: exactly-once event appends and a continuously applied change log."""
