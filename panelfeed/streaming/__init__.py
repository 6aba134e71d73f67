"""Structured Streaming jobs: feed loading, per-meter state and running aggregates."""
