"""Structured Streaming front end of ingestion."""
