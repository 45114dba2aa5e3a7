"""Audits of live-ops segments and configurations."""
