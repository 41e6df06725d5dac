"""Curation, reporting, profiling and modelling of ball-by-ball cricket data on Spark."""

__version__ = "0.1.0"
