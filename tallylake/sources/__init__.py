"""Readers and writers for the file store, workbooks, CSV files, stored tables and the warehouse."""
