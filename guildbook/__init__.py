"""Spark jobs for a chat service with a points economy.

Every job and report takes a Spark session and a source directory and returns a
DataFrame. See the README for the full list.
"""

__version__ = "0.1.0"
