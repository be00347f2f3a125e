"""Spark jobs that clean and tabulate hand-transcribed census returns: farms, land parcels, people and families."""

__version__ = "0.1.0"
