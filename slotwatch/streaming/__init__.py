"""Structured Streaming jobs: ingest, tumbling metrics and alert scoring."""
