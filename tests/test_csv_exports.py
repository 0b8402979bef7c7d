"""Tests for reading and loading CSV exports, using synthetic and deliberately malformed files."""

import random

import pytest

from tests.support import (
    HEADER,
    assert_same_rows,
    bronze,
    make_line,
    record,
    collect_sorted_tuples,
    write_export,
)
from tillbook.plans.bronze import FILE_REPORT_TABLE, load_bronze
from tillbook.plans.ledger import LEDGER_TABLE, MALFORMED_LINES_TABLE
from tillbook.quality.gates import GateError, add_file_check_results
from tillbook.schemas import BRONZE, EXPORT_ARCHIVE
from tillbook.session import configured
from tillbook.sources.csv_exports import number_lines, read_lines, summarize_files
from tillbook.sources.csv_inference import scan_csv
from tillbook.sources.export_archive import decode_archived_lines, restore_exports
from tillbook.sources.tables import create_small_dataframe
from tillbook.sources.warehouse import BRONZE_TABLE, STAGING_VIEW


@pytest.fixture
def small_splits(spark):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        yield


def create_archive_df(spark, files):
    rows = [
        (file_id, line_no, text.encode("latin-1"))
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    random.Random(8).shuffle(rows)
    return create_small_dataframe(spark, rows, EXPORT_ARCHIVE)


@pytest.mark.usefixtures("small_splits", "no_broadcast")
def test_records_round_trip_across_file_splits(spark, warehouse, tmp_path):
    edge_cases = {
        "product_name": 'café 12" x, y\x85',
        "postal_code": "05401",
        "city": " \xa0",
    }
    values = [{"row_id": n, "state": None, **edge_cases} for n in range(100)]
    csv_lines = [HEADER, '"cut off', "", *(record(**v) for v in values), "TOTAL,100"]
    result = load_bronze(
        warehouse, write_export(tmp_path / "in/a b.csv", csv_lines, "\r\n"), 99
    )
    assert (result.rows_loaded, result.columns) == (100, list(BRONZE))
    assert_same_rows(
        warehouse.published(STAGING_VIEW),
        bronze(spark, [make_line(**v) for v in values]),
    )


def test_columns_are_matched_by_name_in_each_file(warehouse, tmp_path):
    header = "ORDER-ID,Sales,Note,sales"
    write_export(tmp_path / "in/a.csv", [header, "A,1,x,2", header])
    write_export(
        tmp_path / "in/b.csv", ['"Sales","Order ID"', '"$3","B"', '"4","NULL"']
    )
    write_export(tmp_path / "in/c.csv", [" Order ID,Sales", "C,5"])
    result = load_bronze(warehouse, str(tmp_path / "in"), minimum_rows=1)
    assert collect_sorted_tuples(
        warehouse.read(BRONZE_TABLE), "order_id", "sales", "city"
    ) == [
        (None, 4.0, None),
        ("A", 1.0, None),
        ("B", None, None),
        ("ORDER-ID", None, None),
    ]
    ((path, failed_checks),) = collect_sorted_tuples(result.rejected_files)
    assert path.endswith("/c.csv")
    assert failed_checks == "order_id_column_exists,minimum_row_count"


def test_bronze_is_unchanged_when_all_files_are_rejected(warehouse, tmp_path):
    load_bronze(warehouse, write_export(tmp_path / "good/a.csv", [HEADER, record()]), 0)
    with pytest.raises(GateError) as exc_info:
        load_bronze(warehouse, write_export(tmp_path / "bad/a.csv", [HEADER]), 0)
    assert exc_info.value.failed_checks == ("file_has_rows", "minimum_row_count")
    assert warehouse.read(BRONZE_TABLE).count() == 1


def test_empty_directory_fails_raw_quality_gate(warehouse, tmp_path):
    (tmp_path / "in").mkdir()
    with pytest.raises(GateError):
        load_bronze(warehouse, str(tmp_path / "in"))
    assert not warehouse.table(BRONZE_TABLE).exists()


def test_archived_exports_are_restored_byte_for_byte(spark, tmp_path):
    files = {n: ["Größe", "", *map(str, range(n * 10))] for n in range(20)}
    restore_exports(create_archive_df(spark, files), str(tmp_path))
    for file_id, lines in files.items():
        (path,) = tmp_path.glob(f"file_id={file_id}/part-*")
        assert path.read_text("latin-1").splitlines() == lines


def test_restore_preserves_line_order_when_sort_spills(spark, tmp_path):
    archive_df = spark.range(600_000).selectExpr(
        "id % 3 AS file_id",
        "id div 3 AS line_no",
        "binary(string(id div 3)) AS line_bytes",
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        restore_exports(archive_df, str(tmp_path))
    expected = [str(n) for n in range(200_000)]
    files = tmp_path.glob("*/part-*")
    assert [path.read_text().split() == expected for path in files] == [True] * 3


def test_large_export_is_sharded_and_validated_as_one_file(spark, warehouse, tmp_path):
    records = [record(row_id=n) for n in range(200)]
    files = {1: [HEADER, *records], 2: [HEADER, *records[:150]]}
    restore_exports(
        create_archive_df(spark, files), str(tmp_path / "in"), lines_per_shard=10
    )
    shards = [
        path.read_text().splitlines() for path in tmp_path.glob("in/file_id=1/part-*")
    ]
    assert len(shards) == 8
    assert {lines[0] for lines in shards} == {HEADER}

    result = load_bronze(warehouse, str(tmp_path / "in"), minimum_rows=150)
    assert collect_sorted_tuples(warehouse.read(BRONZE_TABLE), "row_id") == [
        (n,) for n in range(200)
    ]
    assert collect_sorted_tuples(result.rejected_files) == [("2", "minimum_row_count")]


@pytest.mark.usefixtures("small_splits")
def test_lines_are_numbered_across_splits(spark, tmp_path):
    input_dir = write_export(tmp_path / "a.csv", [str(n) for n in range(1, 3001)])
    numbered_df = number_lines(read_lines(spark, input_dir))
    assert collect_sorted_tuples(numbered_df, "line_no", "line") == [
        (n, str(n)) for n in range(1, 3001)
    ]


def test_scan_csv_infers_schema_across_files(spark, tmp_path):
    write_export(
        tmp_path / "a.csv", ["Postal Code,Unit.Price,Name", '05401,1,"café, 12"""', "x"]
    )
    write_export(tmp_path / "b.csv", ["Postal-Code,UNIT.PRICE,Other", "NA,2.5,"])
    scanned_df = scan_csv(spark, str(tmp_path))
    expected_types = {
        "postal_code": "bigint",
        "unit.price": "double",
        "name": "string",
        "other": "string",
    }
    assert scanned_df.dtypes == list(expected_types.items())
    assert collect_sorted_tuples(scanned_df) == [
        (None, 2.5, None, None),
        (5401, 1.0, 'café, 12"', None),
    ]


@pytest.mark.usefixtures("small_splits")
def test_bom_validation_matches_between_files_and_archive(spark, warehouse, tmp_path):
    headers = ["Order ID,Sales", "Sales,Order ID", '"Sales",Order ID', '"a","b"', ""]
    header_variants = [
        bom + header for header in headers for bom in ("\xef\xbb\xbf", "")
    ]
    files = {
        n: [header, *["1,2"] * 900, "3"] for n, header in enumerate(header_variants)
    }
    for n, lines in files.items():
        write_export(
            tmp_path / f"in/file_id={n}/a.csv",
            ["\r\n".join(lines)],
            "\n" * (n % 4 // 2),
        )
    load_bronze(warehouse, str(tmp_path / "in"), minimum_rows=1)
    expected_df = add_file_check_results(
        summarize_files(decode_archived_lines(create_archive_df(spark, files))), 1
    )
    select_exprs = ("bigint(file_id)", "record_count", "failed_checks")
    report_df = warehouse.read(FILE_REPORT_TABLE)
    assert collect_sorted_tuples(
        report_df.selectExpr(*select_exprs)
    ) == collect_sorted_tuples(expected_df.selectExpr(*select_exprs))
    assert collect_sorted_tuples(report_df.filter("accepted"), "file_id") == [
        ("1",),
        ("2",),
        ("3",),
        ("5",),
    ]


@pytest.mark.usefixtures("small_splits")
def test_ledger_reconciles_line_counts_and_includes_empty_files(warehouse, tmp_path):
    lines = [
        HEADER,
        *[record()] * 40,
        "",
        record(order_id="NA"),
        '"open',
        record() + ",x",
    ]
    write_export(tmp_path / "in/file_id=1/a.csv", lines)
    write_export(tmp_path / "in/file_id=2/a b.csv", [])
    write_export(tmp_path / "in/file_id=3/a.csv", ["\xef\xbb\xbf"], line_end="")
    result = load_bronze(warehouse, str(tmp_path / "in"), 1, with_ledger=True)
    empty_file_entry = (
        *[0] * 7,
        "file_has_rows,order_id_column_exists,minimum_row_count",
        "",
    )
    assert collect_sorted_tuples(warehouse.read(LEDGER_TABLE)) == [
        ("1", 44, 1, 2, 0, 41, 1, 0, "", ",".join(BRONZE)),
        ("2", *empty_file_entry),
        ("3", *empty_file_entry),
    ]
    assert collect_sorted_tuples(result.rejected_files, "file_id") == [("2",), ("3",)]
    malformed_lines = collect_sorted_tuples(
        warehouse.read(MALFORMED_LINES_TABLE), "line_no", "reason"
    )
    assert malformed_lines == [(44, "bad_quoting"), (45, "too_many_fields")]

    with pytest.raises(GateError):
        load_bronze(warehouse, str(tmp_path / "in"), with_ledger=True)
    assert collect_sorted_tuples(warehouse.read(LEDGER_TABLE), "rejected_rows") == [
        (0,),
        (0,),
        (41,),
    ]


def test_extra_columns_are_loaded_only_when_enabled(warehouse, tmp_path):
    write_export(
        tmp_path / "in/a.csv", ["Order ID,File ID,a.`b,,File ID", "A,1,NA,x,2"]
    )
    input_dir = write_export(tmp_path / "in/b.csv", ["Rejected", "1"])
    load_bronze(warehouse, input_dir, 0, extra_columns=True)
    (row,) = warehouse.published(STAGING_VIEW).collect()
    assert list(row.asDict().items())[21:] == [("a.`b", None), ("file_id", "1")]
    load_bronze(warehouse, input_dir, 0)
    assert warehouse.published(STAGING_VIEW).columns == list(BRONZE)


@pytest.mark.usefixtures("small_splits")
def test_multiline_values_are_preserved_across_splits(spark, warehouse, tmp_path):
    names = ["plain", "a\nb", 'a\r\n\r\n"b"\n', "long\n" * 900]
    values = [{"row_id": n, "product_name": names[n % 4]} for n in range(12)]
    escaped_rows = (
        [str(field).replace('"', '""') for field in make_line(**v).values()]
        for v in values
    )
    quoted_records = (",".join(f'"{field}"' for field in row) for row in escaped_rows)
    input_dir = write_export(
        tmp_path / "in/a.csv", [HEADER, *quoted_records, '"too\nshort"'], "\r\n"
    )
    assert load_bronze(warehouse, input_dir, 11, multiline=True).rows_loaded == 12
    assert_same_rows(
        warehouse.read(BRONZE_TABLE), bronze(spark, [make_line(**v) for v in values])
    )


def test_scan_csv_rejects_too_many_columns(spark, tmp_path):
    input_dir = write_export(tmp_path / "a.csv", [",".join(map(str, range(1001)))])
    with pytest.raises(ValueError, match="over 1000 columns"):
        scan_csv(spark, input_dir)
