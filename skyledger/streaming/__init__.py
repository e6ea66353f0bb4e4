"""Structured Streaming jobs over the report topic, history files and the count log."""
