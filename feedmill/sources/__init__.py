"""Readers for landing tables, raw response dumps and replays of both."""
