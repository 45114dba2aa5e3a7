"""Scheduled alerting. Alerts are written to outbox tables for delivery by a downstream sender."""
