"""Structured Streaming operators over the live quote feed."""
