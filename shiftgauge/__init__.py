"""Contact-centre performance analytics on Spark: loading, rollups, models and reports."""

__version__ = "0.1.0"
