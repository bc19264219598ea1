"""Structured Streaming jobs: the batch operators run per micro-batch."""
