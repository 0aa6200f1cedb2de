"""Structured Streaming jobs that update tables and alerts as data arrives."""
