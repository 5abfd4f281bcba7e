"""Structured Streaming jobs over the sales-line stream."""
