"""Structured Streaming: exactly-once ingestion of landed result files and live totals."""
