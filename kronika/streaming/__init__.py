"""Structured Streaming sources, sinks and operators."""
