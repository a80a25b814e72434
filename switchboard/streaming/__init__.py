"""Incremental ingestion of leg extracts as they arrive."""
