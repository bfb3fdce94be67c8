"""Structured Streaming jobs that resume from a checkpoint with exactly-once semantics."""
