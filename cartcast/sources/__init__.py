"""Readers and writers for the log, the catalog, the allowlist and stage tables."""
