"""Utilities for skew handling and fault tolerance on a cluster: hot-key splitting and shared scratch space."""
