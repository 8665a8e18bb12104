"""Consumer-loan analytics on Spark: reports, data quality, default prediction and streaming."""

__version__ = "0.1.0"
