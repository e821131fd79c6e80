"""Structured Streaming jobs that incrementally update a workspace's tables as files arrive."""
