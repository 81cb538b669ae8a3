"""Structured Streaming loads of the raw layer and the facts."""
