"""Reconcile clinic billing with payments on Spark, and turn the audit into training data."""

__version__ = "0.1.0"
