"""Validate, publish and analyse a retailer's sales feeds on Apache Spark."""

__version__ = "0.1.0"
