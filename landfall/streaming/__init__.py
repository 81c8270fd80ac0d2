"""Structured Streaming: continuous ingest of stage objects and the scheduled per-minute jobs."""
