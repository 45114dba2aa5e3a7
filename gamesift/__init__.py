"""Analytics, fraud, alerting and data-quality jobs for mobile game event data, on PySpark."""

__version__ = "0.1.0"
