"""Tracking and processing of user deletion requests."""
