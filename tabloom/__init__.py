"""Flatten, clean and load raw JSON, XML and CSV data with Spark."""

__version__ = "0.1.0"
