"""Structured Streaming jobs over arriving harvest batches and record files."""
