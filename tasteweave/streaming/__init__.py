"""Structured Streaming jobs for file uploads and the rating feed."""
