"""Structured Streaming ingestion of collision and weather deliveries."""
