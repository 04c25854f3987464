"""Structured Streaming jobs: the scoring stream and live monitors."""
