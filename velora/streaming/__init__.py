"""Structured Streaming jobs: hourly volume, continuous features and alerts."""
