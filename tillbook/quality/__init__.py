"""Data quality: pre-load quality gates, post-build data tests and diagnostic audits."""
