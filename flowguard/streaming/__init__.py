"""Structured Streaming jobs on the collector's live feed."""
