"""Operators for player data deletion requests, from parsing support messages to closing tickets."""
