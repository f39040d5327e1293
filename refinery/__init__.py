"""Load, clean, integrate and version the data of a business review site with Spark."""

__version__ = "0.1.0"
