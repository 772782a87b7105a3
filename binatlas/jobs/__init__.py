"""Batch jobs that write output or maintain stored tables."""
