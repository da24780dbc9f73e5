"""Blotter turns raw police incident records into a tested star schema on Spark."""

__version__ = "0.1.0"
