"""Fraud scoring for payment ledgers on Spark: prepare, train, publish, score and report."""

__version__ = "0.1.0"
