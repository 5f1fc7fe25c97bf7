"""Structured Streaming versions of mapping, monitoring and review handling."""
