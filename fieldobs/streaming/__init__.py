"""Structured Streaming jobs: incremental loads and running aggregates with checkpointed progress."""
