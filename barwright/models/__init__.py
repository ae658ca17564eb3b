"""Deterministic models trained on the bars and the load attempts."""
