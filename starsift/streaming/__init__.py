"""Structured Streaming jobs for landing files and the review feed."""
