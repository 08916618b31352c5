"""Spark jobs for nightly-price analytics on short-stay listings."""

__version__ = "0.1.0"
