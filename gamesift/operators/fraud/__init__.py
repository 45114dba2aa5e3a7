"""Fifteen fraud patterns, the scorecard that combines them, and the rules for confirming suspected fraud."""
