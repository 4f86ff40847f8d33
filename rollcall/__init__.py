"""Monthly reconciliation of health-plan enrollment on Apache Spark."""

__version__ = "0.1.0"
