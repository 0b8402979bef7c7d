"""Quality reports for delivered CSV files: header drift and malformed lines.

Both reports take numbered lines (``file_id``, ``line_no``, ``line``) and cover rejected files too.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    col,
    concat,
    expr,
    get,
    lit,
    posexplode,
    size,
    when,
)

from tillbook.functions import csv_fields
from tillbook.operators.rows import evaluate_once
from tillbook.schemas import BRONZE
from tillbook.sources.csv_inference import get_data_lines, headers

# Classifies a malformed ``line`` by comparing its ``field_count`` with the header's ``width``.
MALFORMED_REASON_SQL = """CASE
    WHEN field_count = width OR line = '' THEN NULL
    WHEN field_count < width THEN 'too_few_fields'
    WHEN field_count > width THEN 'too_many_fields'
    ELSE 'bad_quoting'
END"""


def header_drift(
    lines: DataFrame, expected_columns: Iterable[str] = BRONZE
) -> DataFrame:
    """Classify header fields as ``expected``, ``extra`` or ``repeated``, and list ``missing`` ones."""
    expected_names = lit(list(expected_columns))
    names_with_missing = concat("names", array_except(expected_names, "names"))
    fields = headers(lines).select(
        "*", posexplode(names_with_missing).alias("pos", "column_name")
    )
    name = col("column_name")
    field_no = (col("pos") + 1).cast("bigint")
    in_header = field_no <= size("names")
    status = (
        when(~in_header, "missing")
        .when(array_position("names", name) < field_no, "repeated")
        .when(array_contains(expected_names, name), "expected")
        .otherwise("extra")
    )
    return fields.select(
        "file_id",
        when(in_header, field_no).alias("field_no"),
        get("raw_names", "pos").alias("raw_name"),
        "column_name",
        status.alias("status"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty data lines that a load skips as malformed, with the reason.

    Each line is validated independently, so an unclosed quote does not affect the rest of the file.
    """
    field_count = expr(csv_fields.count_fields("line")).cast("bigint")
    data_lines = evaluate_once(
        get_data_lines(lines, headers(lines)), "field_count", field_count
    )
    malformed = data_lines.withColumn("reason", expr(MALFORMED_REASON_SQL)).filter(
        "reason IS NOT NULL"
    )
    return malformed.selectExpr(
        "file_id", "line_no", "reason", "field_count", "line AS line_text"
    )
