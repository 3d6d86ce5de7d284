"""Recommendations from implicit feedback (views, plays, watch time), on Spark."""

__version__ = "0.1.0"
