"""Structured Streaming jobs over the feature topic: gating, scoring,
alerting, de-duplication and running counts, each with a checkpoint so a
restart resumes where the last run stopped."""
