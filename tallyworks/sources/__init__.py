"""Readers and writers for raw tables, stored tables, CSV exports, databases and the search service."""
