"""Structured Streaming jobs: file and message streams, event-time windows, per-key state."""
