"""Structured Streaming jobs over stored messages and pages."""
