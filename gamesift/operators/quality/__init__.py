"""Profiling event parameters, auditing them against rules, and comparing two app versions."""
