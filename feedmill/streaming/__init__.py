"""Structured Streaming jobs that can be stopped and resumed without losing or duplicating rows."""
