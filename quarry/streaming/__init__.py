"""Structured Streaming jobs and their idempotent update-mode sink."""
