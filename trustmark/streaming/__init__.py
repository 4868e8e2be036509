"""Structured Streaming jobs that keep evidence tables and latest-state tables current."""
