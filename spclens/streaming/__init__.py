"""Structured Streaming jobs over arriving sessions and chamber visits."""
