"""Structured Streaming jobs for the change feed and the CSV export folder.

A job's ``start`` returns a running query that processes the available data and stops, or keeps
running if given an interval such as ``every="1 minute"``. Checkpoints are stored in the warehouse
alongside the tables and writes are idempotent, so a restart never loses or duplicates data.
"""
