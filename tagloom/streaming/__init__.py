"""Incremental versions of the signals and monitors, on Structured Streaming."""
