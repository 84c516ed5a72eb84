"""Spark jobs for three kinds of operational data: pharmacy stock, bus positions and court cases."""

__version__ = "0.1.0"
