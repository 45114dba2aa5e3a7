"""Threshold alerts on event counts, distinct users and analyst-defined queries."""
