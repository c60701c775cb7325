"""Wardhouse builds and maintains a hospital data warehouse with Apache Spark."""

__version__ = "0.1.0"
