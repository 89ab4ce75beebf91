"""Structured Streaming jobs that keep staging, marts and checks current."""
