"""Structured Streaming jobs. Each checkpoints its progress and tolerates replayed batches."""
