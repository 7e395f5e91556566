"""PySpark warehouse, sensor and monitoring jobs for an online shop."""

__version__ = "0.1.0"
