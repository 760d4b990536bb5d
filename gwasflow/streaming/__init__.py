"""Structured Streaming jobs: statistics ingest, upload parsing and
incremental cleaning."""
