"""Structured Streaming: readings, star upserts and landing, micro-batch by micro-batch."""
