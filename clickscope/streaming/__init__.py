"""Structured Streaming jobs: ad-click fraud control and totals, site windows, word and term streams."""
