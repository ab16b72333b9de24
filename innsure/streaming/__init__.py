"""Structured Streaming replicas of the source tables."""
