"""Structured Streaming jobs that incrementally update stored tables as the census is transcribed."""
