"""Structured Streaming jobs: landing change topics and loading landed files."""
