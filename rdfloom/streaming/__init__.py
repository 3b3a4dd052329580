"""Streaming jobs over the link dump."""

__all__ = [
]
