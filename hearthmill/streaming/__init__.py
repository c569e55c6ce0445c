"""Structured Streaming jobs that incrementally update tables as lines and files arrive."""
