"""Structured Streaming jobs: running word counts and the relay feed."""
