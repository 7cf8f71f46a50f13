"""Security log analytics for a fleet of Linux hosts, on Apache Spark."""

__version__ = "0.1.0"
