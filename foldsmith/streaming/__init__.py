"""Structured Streaming jobs that incrementally update results as new data arrives."""
