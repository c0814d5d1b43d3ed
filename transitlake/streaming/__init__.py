"""Continuous ingestion of feed deliveries with Structured Streaming."""
