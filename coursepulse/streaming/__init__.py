"""Structured Streaming versions of the activity and assessment aggregates."""
