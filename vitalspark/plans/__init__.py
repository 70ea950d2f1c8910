"""Batch jobs that combine sources, operators and sinks within a workspace directory."""
