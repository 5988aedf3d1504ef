"""Structured Streaming jobs with checkpoints and replay-safe sinks."""
