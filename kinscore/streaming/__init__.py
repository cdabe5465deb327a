"""Structured Streaming jobs that incrementally update extracts, totals, features and scores."""
