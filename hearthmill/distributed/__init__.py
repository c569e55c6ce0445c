"""Distributed processing primitives that are robust to key skew."""
