"""Structured Streaming jobs over the raw attempt feed."""
