"""Ingestion of vendor files and the live-ops calendar into tables."""
