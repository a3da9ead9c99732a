"""Streaming jobs: incremental file loads and continuously maintained tables."""
