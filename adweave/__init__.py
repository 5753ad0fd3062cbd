"""Reporting, identity resolution and user profiling for mobile advertising logs on Spark."""

__version__ = "0.1.0"
