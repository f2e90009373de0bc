"""Helpers for comparing job results with reference SQL run by DuckDB."""
