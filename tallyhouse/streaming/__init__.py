"""Structured Streaming jobs that ingest exports and workbooks from landing directories."""
