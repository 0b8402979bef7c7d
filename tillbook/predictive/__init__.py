"""Predictive models fitted on silver order lines using MLlib or DataFrame aggregations."""
