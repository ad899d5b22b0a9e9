"""Structured Streaming applications and keyed-state processors."""
