"""Structured Streaming word counts and line ingestion."""
