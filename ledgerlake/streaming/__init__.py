"""Structured Streaming jobs: continuous landing and the live fetch status."""
