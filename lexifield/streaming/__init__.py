"""Structured Streaming jobs over the review feed and over dump files."""
