"""DataFrame-to-DataFrame operators: cleaning, gold models and their shared utilities."""
