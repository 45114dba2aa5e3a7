"""Streaming ingestion, alerting and temporary-user detection."""
