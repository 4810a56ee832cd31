"""Monthly new-vehicle registration analytics on Spark, from raw national releases to reports."""

__version__ = "0.1.0"
