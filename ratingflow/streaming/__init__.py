"""Structured Streaming jobs that incrementally update statistics, features and predictions."""
