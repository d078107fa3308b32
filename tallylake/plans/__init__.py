"""Batch jobs of the nightly pipeline: convert, bronze, silver, gold, archive, and compaction."""
