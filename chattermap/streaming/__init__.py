"""Structured Streaming jobs that update results incrementally as posts and reactions arrive."""
