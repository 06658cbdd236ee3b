"""Structured Streaming jobs: live ingest, running panels and continuous scoring."""
