"""Structured Streaming jobs for deliveries, notes and export files."""
