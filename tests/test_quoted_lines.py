"""Test multiline CSV records that span file splits and Arrow batches."""

from tests.support import recorded_plans, collect_sorted_tuples, write_export
from tillbook.session import configured
from tillbook.sources.csv_exports import merge_multiline_records, read_lines


def test_merges_multiline_records_without_range_partitioning(spark, tmp_path):
    # Synthetic records; the last one deliberately has an unclosed quote.
    records = [f'{n},"' + 'é""\r\n\n' * (n % 7) ** 2 + '","a\nb"' for n in range(30)]
    records += ["plain", "", '"open\nrest\n']
    for name in ("a.csv", "b.csv"):
        folder = write_export(tmp_path / name, ["\n".join(records)], line_end="")
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "200",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.maxPartitionNum": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with configured(spark, small_split_conf), recorded_plans() as plans:
        merged_df = merge_multiline_records(read_lines(spark, folder))
    assert "rangepartitioning" not in "".join(plans[spark])
    actual = collect_sorted_tuples(
        merged_df, "file_id", "block", "position", "bytes", "line"
    )
    assert [row[-1] for row in actual] == records * 2
    assert sum(row[-2] for row in actual) == 2 * (tmp_path / "a.csv").stat().st_size
