"""Structured Streaming jobs: incremental cleaning, running counts and current versions."""
