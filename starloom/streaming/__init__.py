"""Incremental maintenance of the sales fact and its time reports from streamed order tables."""

__all__ = []
