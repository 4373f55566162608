"""Structured Streaming jobs: landing feeds, refreshing features, serving cards."""
