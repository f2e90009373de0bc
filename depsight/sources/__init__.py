"""Readers and writers for the landed tables and published feature tables."""
