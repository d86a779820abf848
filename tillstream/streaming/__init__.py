"""Structured Streaming jobs on the invoice topic."""
