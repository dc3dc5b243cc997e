"""Structured Streaming jobs over the topic log and the trade stream."""
