"""Data quality checks for the lake layers and dimension tables."""
