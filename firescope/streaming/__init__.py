"""Incremental ingest of incident exports."""
