"""Profiling and auditing of event parameters, and validation of new app versions."""
