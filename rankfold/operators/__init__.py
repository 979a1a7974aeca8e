"""Reusable DataFrame building blocks: grouped statistics, top-k, merges, sinks."""
