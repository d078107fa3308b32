"""Turns distributors' daily sales and stock reports into analysis-ready tables on Spark."""

__version__ = "0.1.0"
