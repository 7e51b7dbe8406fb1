"""Structured Streaming jobs: continuous report, ingest and loading."""
