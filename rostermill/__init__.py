"""Load, clean, profile and report on messy HR data with PySpark."""

__version__ = "0.1.0"
