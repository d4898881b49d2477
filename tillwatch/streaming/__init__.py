"""Structured Streaming jobs. Each maintains one table and restarts without data loss or duplicates."""
