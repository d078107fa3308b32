"""Intake checks for distributor deliveries: pending, invalid and missing files."""
