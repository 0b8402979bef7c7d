"""Tests for batched CSV parsing and the number of tasks used to list export files."""

from itertools import product

import numpy as np
import pyarrow as pa

from tests.support import (
    HEADER,
    evaluate,
    get_physical_plan,
    record,
    collect_sorted_tuples,
    write_export,
)
from tillbook.functions import csv_fields
from tillbook.functions.csv_batches import CsvFieldBatch
from tillbook.session import configured
from tillbook.sources import csv_exports


def test_batch_parser_matches_sql_expressions(spark):
    # Synthetic input: every sequence of up to six tokens, most with malformed quoting.
    tokens = ('"', ",", "NA", "\xe9", "\r\n")
    lines = [
        None,
        *("".join(parts) for n in range(7) for parts in product(tokens, repeat=n)),
    ]
    parse_expr = f"transform({csv_fields.split_fields('x')}, f -> {csv_fields.parse_field_value('f')})"
    expected = [parsed or [] for parsed in evaluate(spark, parse_expr, lines, "string")]
    batch = CsvFieldBatch(pa.array(["left out", *lines])[1:])
    assert batch.counts.tolist() == list(map(len, expected))
    for position in range(9):
        row_indices = np.flatnonzero(batch.counts >= position)
        actual = batch.values(
            row_indices, np.full(len(row_indices), position)
        ).to_pylist()
        assert actual == [[None, *expected[i]][position] for i in row_indices]


def test_reads_exports_across_batches_without_per_row_parsing(spark, tmp_path):
    # The malformed lines are synthetic and fill an entire batch.
    quoted_record = record(order_id="B", product_name='12" Rule, Oak')
    write_export(
        tmp_path / "a.csv", [HEADER, record(order_id="A"), '1,"cut', "", quoted_record]
    )
    exports_dir = write_export(
        tmp_path / "b.csv", ["Product Name,Order ID", 'NA,"C"', "too,wide,"]
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        lines_df = csv_exports.read_lines(spark, exports_dir)
        files_df = csv_exports.summarize_exports(
            lines_df, csv_exports.find_empty_files(spark, exports_dir)
        )
        records_df = csv_exports.read_records(lines_df, files_df)
        assert collect_sorted_tuples(
            files_df, "record_count", "data_lines", "empty_lines"
        ) == [(1, 2, 0), (2, 4, 1)]
        actual = collect_sorted_tuples(
            records_df.filter("order_id != 'A'"), "order_id", "product_name"
        )
        assert (records_df.count(), actual) == (
            3,
            [("B", '12" Rule, Oak'), ("C", None)],
        )
    assert "split(line" not in get_physical_plan(records_df)
    assert "RLIKE(line" not in get_physical_plan(files_df)


def test_file_listing_task_count_is_bounded(spark, tmp_path):
    for file_id in range(120):
        write_export(tmp_path / f"file_id={file_id}/a.csv", [HEADER])
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        assert len(csv_exports.read_lines(spark, str(tmp_path)).inputFiles()) == 120
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("listing"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert 0 < sum(stage.numTasks for stage in stages) <= 32
