"""Spark jobs that keep purchase records and their effective-dated customer identity map consistent."""

__version__ = "0.1.0"
