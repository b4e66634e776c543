"""Streaming jobs over the order feed and the report batches."""
