"""City telemetry on Spark: validation, enrichment, summaries, incident detection and analytics."""

__version__ = "0.1.0"
