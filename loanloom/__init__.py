"""Loan portfolio analytics and default prediction on Apache Spark."""

__version__ = "0.1.0"
