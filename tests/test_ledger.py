"""Tests for the ingestion ledger's line counts and malformed line reporting."""

from tests.support import recorded_plans, collect_sorted_tuples, write_export
from tillbook.plans.bronze import load_bronze
from tillbook.plans.ledger import LEDGER_TABLE, MALFORMED_LINES_TABLE
from tillbook.session import configured


def test_malformed_lines_are_numbered_across_batches_without_per_line_regex(
    warehouse, tmp_path
):
    # The malformed lines are synthetic test data.
    lines = [
        "City,Order ID",
        '"A, B",1',
        "",
        'C,"NA"',
        '"cut',
        "short",
        "D,",
        "E,2,3",
        "F,4",
    ]
    input_dir = write_export(tmp_path / "in/a.csv", lines)
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    with configured(warehouse.spark, small_batch_conf), recorded_plans() as plans:
        load_bronze(warehouse, input_dir, 1, with_ledger=True)
    malformed_df = warehouse.read(MALFORMED_LINES_TABLE).drop("file_id")
    assert collect_sorted_tuples(malformed_df) == [
        (5, "bad_quoting", None, '"cut'),
        (6, "too_few_fields", 1, "short"),
        (8, "too_many_fields", 3, "E,2,3"),
    ]
    count_columns = (
        "data_lines",
        "empty_lines",
        "malformed_lines",
        "bronze_rows",
        "removed_rows",
    )
    assert collect_sorted_tuples(warehouse.read(LEDGER_TABLE), *count_columns) == [
        (8, 1, 3, 4, 2)
    ]
    assert "RLIKE(line" not in "".join(plans[warehouse.spark])
