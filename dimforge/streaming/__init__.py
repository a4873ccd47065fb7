"""Structured Streaming jobs that keep the warehouse's facts and the person dimension current."""

__all__ = [
]
