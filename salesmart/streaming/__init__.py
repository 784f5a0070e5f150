"""Structured Streaming jobs that keep the current-orders table and the
sales fact up to date as raw rows arrive."""
