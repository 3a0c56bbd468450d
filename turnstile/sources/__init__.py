"""Readers and writers: extracts, request logs, models, stores, reports."""
