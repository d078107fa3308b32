"""Streaming versions of the batch jobs. None uses a watermark, so late rows are never dropped."""
