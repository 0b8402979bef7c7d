"""Batch jobs that write to the warehouse: loads, builds, merges and the daily refresh."""
