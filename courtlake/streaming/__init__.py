"""Structured Streaming loads from landed feed folders."""
