"""Structured Streaming jobs over order-line exports."""
