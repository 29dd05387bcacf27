"""Structured Streaming versions of the jobs: feeds, order status, entry, matching."""
