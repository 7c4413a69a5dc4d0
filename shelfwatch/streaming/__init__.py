"""Structured Streaming jobs: the batch operators applied as runs and pages land."""
