"""Continuous loading: deliveries processed as their manifest entries arrive."""

__all__ = []
