"""Structured Streaming jobs. Each recovers after a restart without losing or duplicating a batch."""
