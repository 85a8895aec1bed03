"""Structured Streaming jobs that monitor a running migration."""
