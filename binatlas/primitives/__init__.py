"""Reusable operations that keep partitions balanced under key skew."""
