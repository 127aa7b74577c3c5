"""Structured Streaming versions of the order cleaning and its reports."""
