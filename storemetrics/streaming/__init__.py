"""Structured Streaming jobs that keep the store's tables current as files arrive."""
