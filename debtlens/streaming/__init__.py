"""Structured Streaming jobs that keep admission, quarantine and the summary
current as source files land."""
