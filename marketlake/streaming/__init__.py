"""Structured Streaming jobs that handle late data and resume from their checkpoints on restart."""
