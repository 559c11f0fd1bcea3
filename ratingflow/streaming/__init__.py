"""Structured Streaming versions of the feed and graph queries."""
