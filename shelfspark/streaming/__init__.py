"""Structured Streaming twins of the stateful jobs."""
