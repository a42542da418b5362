"""Readers and writers for input tables, CSV, JSON, keyed files, SQL, databases and persisted tables."""
