"""Structured Streaming versions of the ingest and feature jobs."""
