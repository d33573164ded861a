"""Structured Streaming jobs over wide daily load files arriving over time."""
