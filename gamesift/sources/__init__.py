"""Readers for raw tables and vendor files, and writers for tables and exports."""
