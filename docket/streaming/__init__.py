"""Structured Streaming variants of the reply and outbox jobs."""
