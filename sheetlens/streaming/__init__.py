"""Structured Streaming versions of the order typing and monthly revenue jobs."""
