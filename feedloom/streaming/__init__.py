"""Structured Streaming jobs: running counts, hourly intake windows and continuous delivery."""
