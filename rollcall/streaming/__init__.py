"""Structured Streaming jobs for change data capture (CDC) and incoming carrier records."""
