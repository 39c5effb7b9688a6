"""Structured Streaming jobs: request scoring, prediction monitoring and image landing."""
