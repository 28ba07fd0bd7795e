"""Structured Streaming jobs that keep reports and decisions current as data arrives."""
