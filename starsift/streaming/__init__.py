"""Structured Streaming jobs that incrementally update tables and models from rating events."""
