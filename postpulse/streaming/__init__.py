"""Structured Streaming jobs: live views, ingest, staging, snapshots and cycles."""
