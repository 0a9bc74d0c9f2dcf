"""Structured Streaming jobs that keep corpus tables and log counts current."""
