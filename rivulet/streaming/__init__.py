"""Structured Streaming forms of the jobs: file-fed log streams, replay-safe sinks
written from ``foreachBatch``, and stateful counts that survive restarts."""
