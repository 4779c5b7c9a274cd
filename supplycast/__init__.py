"""Conservative forecasts of raw-material deliveries, built on Spark DataFrames."""

__version__ = "0.1.0"
