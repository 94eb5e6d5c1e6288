"""A bronze, silver and gold lakehouse for geolocated app events, built on Spark DataFrames."""

__version__ = "0.1.0"
