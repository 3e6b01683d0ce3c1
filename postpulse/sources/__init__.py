"""Readers: archived tables, message topics and the staging store."""
