"""Assign players to segments and verify that they were served their segment's configuration."""
