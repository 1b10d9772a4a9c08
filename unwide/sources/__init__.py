"""Readers and writers for CSV, dependency files, table definitions and stored tables."""
