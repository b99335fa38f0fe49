"""Incremental jobs that run under Structured Streaming or process numbered batches directly."""
