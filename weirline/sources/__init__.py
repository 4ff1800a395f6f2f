"""Readers for files, message topics, relational tables and custom data sources."""
