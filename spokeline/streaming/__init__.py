"""Derived tables that follow their sources: refreshes and Structured Streaming jobs."""
