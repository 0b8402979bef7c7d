"""Column-level helpers composed from Spark's built-in functions.

``text``, ``dates``, ``numbers`` and ``csv_fields`` take and return Spark SQL strings, so the same
definition works in both DataFrames (``selectExpr``, ``F.expr``) and catalog views.
``money`` and ``periods`` take and return ``Column`` objects, for aggregations and reports.
"""
