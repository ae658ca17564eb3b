"""Structured Streaming jobs. They never drop late data, and their results don't depend on micro-batch boundaries."""
