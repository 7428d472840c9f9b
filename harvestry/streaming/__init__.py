"""Structured Streaming jobs: incremental list ingest, detail intake, detail extraction."""
