"""Readers for manifests, tool output and tables, and writers for results."""
