"""Continuous scoring of request logs with Structured Streaming."""
