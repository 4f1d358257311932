"""Structured Streaming jobs. Each applies every micro-batch to its stores exactly once."""
