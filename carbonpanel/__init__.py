"""Country-year CO2 and energy data on Spark: ingestion, models, quality checks and analytics."""

__version__ = "0.1.0"
