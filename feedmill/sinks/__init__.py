"""Append-only writers that keep reruns and crashes from corrupting a table."""
