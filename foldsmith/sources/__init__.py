"""Readers and writers for datasets, score files, logs, reports and persisted tables."""
