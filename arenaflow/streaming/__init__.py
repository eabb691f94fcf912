"""Structured Streaming ingest: the batch ingest run per micro-batch, checkpointed."""
