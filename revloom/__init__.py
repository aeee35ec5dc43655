"""Subscription and revenue analytics on Spark: from raw events to lifetime value."""

from revloom.period import DateWindow, Run

__all__ = ["DateWindow", "Run"]
