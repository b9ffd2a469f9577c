"""Spark jobs that compare the supply of electric-vehicle chargers with demand."""

__version__ = "0.1.0"
