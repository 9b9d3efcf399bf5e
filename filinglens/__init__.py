"""Company fundamentals, trading comparables and valuation models on Apache Spark."""

__version__ = "0.1.0"
