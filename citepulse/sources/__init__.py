"""Readers for the project's tables and exchange formats."""
