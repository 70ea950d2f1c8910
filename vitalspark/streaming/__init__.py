"""Structured Streaming jobs that keep a workspace's tables up to date."""
