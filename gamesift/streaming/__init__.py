"""Structured Streaming implementations of ingestion, alerting and temporary-user detection."""
