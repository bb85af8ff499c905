"""Spark-based quarterly reporting for a portfolio of funded research projects."""

from quartermill.period import Period

__all__ = ["Period"]
