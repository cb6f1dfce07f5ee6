"""Structured Streaming jobs: incremental bar history and the latest-quote table."""
