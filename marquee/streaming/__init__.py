"""Continuous ingestion of catalog deliveries with Structured Streaming."""
