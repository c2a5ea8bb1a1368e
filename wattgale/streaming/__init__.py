"""Structured Streaming jobs that incrementally update results as data arrives."""
