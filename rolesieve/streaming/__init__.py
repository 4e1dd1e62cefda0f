"""Structured Streaming versions of the scoring and label-merging jobs."""
