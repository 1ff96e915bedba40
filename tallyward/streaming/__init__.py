"""Structured Streaming jobs that incrementally update stored tables from uploads and entries."""
