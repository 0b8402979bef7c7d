"""The audit ledger of a daily run, which reconciles every input line."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    bool_or,
    col,
    isnotnull,
    lit,
    when,
)

from tillbook.functions.csv_batches import CsvFieldBatch
from tillbook.functions.money import total
from tillbook.operators.joins import Lookup, join_lookups
from tillbook.operators.rows import explode_records, concat_matching_names
from tillbook.quality.exports import MALFORMED_REASON_SQL
from tillbook.schemas import BRONZE, to_ddl
from tillbook.sources.scratch import spool
from tillbook.sources.warehouse import BRONZE_TABLE, SILVER_TABLE, Warehouse

LEDGER_TABLE = "audit.file_ledger"
MALFORMED_LINES_TABLE = "quarantine.csv_lines"

_SPLIT_COLUMNS = {
    "file_id": "string",
    "path": "string",
    "block": "bigint",
    "width": "int",
}
_MALFORMED_LINE_COLUMNS = {
    "position": "bigint",
    "line": "string",
    "field_count": "bigint",
}


def open_ledger(warehouse: Warehouse, lines: DataFrame, files: DataFrame) -> None:
    """Quarantine the malformed ``lines`` and write a ledger row for each of the validated ``files``.

    ``silver_rows`` is 0 until ``close_ledger`` runs. A single pass finds the malformed lines, their
    line numbers and the records with no order ID; for all other lines, only counts are shuffled.
    """
    layouts = files.selectExpr(
        "path", "file_id", "width", "array_position(names, 'order_id') at"
    )
    lines_with_layout = join_lookups(
        lines.withColumnRenamed("file_id", "path"), Lookup(layouts, ["path"])
    )
    reason = when(isnotnull("line"), F.expr(MALFORMED_REASON_SQL))
    scan_results = spool(
        _scan_malformed_and_counts(lines_with_layout).withColumn("reason", reason)
    )
    warehouse.store(MALFORMED_LINES_TABLE, _number_malformed_lines(scan_results))

    removed_counts = scan_results.groupBy("path").agg(F.sum("removed").alias("removed"))
    is_accepted = bool_and("accepted")
    loaded_flags = {
        name: is_accepted & bool_or(array_contains("names", name)) for name in BRONZE
    }
    record_count = F.sum("own_records")
    metrics = {
        **{name: F.sum(name) for name in ("data_lines", "empty_lines")},
        "malformed_lines": F.sum("data_lines") - F.sum("empty_lines") - record_count,
        "rejected_rows": when(is_accepted, 0).otherwise(record_count),
        "bronze_rows": when(is_accepted, record_count).otherwise(0),
        "removed_rows": total(when(col("accepted"), col("removed"))),
        "silver_rows": lit(0).cast("bigint"),
        "failed_checks": F.max("failed_checks"),
        "columns_loaded": concat_matching_names(loaded_flags),
    }
    by_file = files.join(removed_counts, "path", "left").groupBy("file_id")
    warehouse.store(
        LEDGER_TABLE, by_file.agg(*(expr.alias(name) for name, expr in metrics.items()))
    )


def close_ledger(warehouse: Warehouse) -> None:
    """Record in the ledger that the bronze rows have been loaded into silver."""
    silver_rows = col("bronze_rows") - col("removed_rows")
    warehouse.store(
        LEDGER_TABLE,
        warehouse.read(LEDGER_TABLE).withColumn("silver_rows", silver_rows),
    )


def load_totals(warehouse: Warehouse) -> DataFrame:
    """Return the read, removed and loaded row counts and loaded columns for bronze and silver."""
    count_columns = {
        BRONZE_TABLE: ("data_lines", "bronze_rows"),
        SILVER_TABLE: ("bronze_rows", "silver_rows"),
    }
    counts = (
        total(name).alias(name) for name in ("data_lines", "bronze_rows", "silver_rows")
    )
    load_records = (
        {
            "table_name": name,
            "rows_read": col(read_column),
            "rows_removed": col(read_column) - col(loaded_column),
            "rows_loaded": col(loaded_column),
            "columns_loaded": when(
                col(loaded_column) > 0,
                ",".join(warehouse.table(name).read_or_empty().columns),
            ),
        }
        for name, (read_column, loaded_column) in count_columns.items()
    )
    return (
        warehouse.read(LEDGER_TABLE).agg(*counts).select(explode_records(load_records))
    )


def _scan_malformed_and_counts(lines: DataFrame) -> DataFrame:
    """Return one row per malformed line, and counts of the other lines per batch and file split.

    ``lines`` must include the header's field count (``width``) and order ID position (``at``).
    """
    keys = _SPLIT_COLUMNS | _MALFORMED_LINE_COLUMNS
    metrics = {
        "lines": ([], "count_all"),
        "last": ("last", "max"),
        "removed": ("removed", "sum"),
    }

    def summarize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            fields = CsvFieldBatch(batch["line"])
            is_record = fields.counts == np.array(batch["width"].fill_null(-1))
            record_indices = np.flatnonzero(is_record)
            missing_order_id = np.zeros(len(batch), np.int64)
            order_ids = fields.values(
                record_indices, np.array(batch["at"].fill_null(0))[record_indices]
            )
            missing_order_id[record_indices] = np.array(order_ids.is_null(), bool)
            is_malformed = pc.and_(
                pa.array(~is_record), pc.not_equal(batch["line"], "")
            )
            field_count = pa.array(fields.counts, mask=fields.counts == 0)
            with_field_count = batch.append_column("field_count", field_count)
            columns = {name: with_field_count[name] for name in keys}
            columns |= {
                name: pc.if_else(is_malformed, with_field_count[name], None)
                for name in _MALFORMED_LINE_COLUMNS
            }
            table = pa.table(
                {**columns, "last": batch["position"], "removed": missing_order_id}
            )
            groups = table.group_by(list(keys), use_threads=False).aggregate(
                [*metrics.values()]
            )
            yield from groups.rename_columns([*keys, *metrics]).to_batches()

    input_df = lines.select(
        "file_id", "path", "block", "position", "line", "width", "at"
    )
    return input_df.mapInArrow(
        summarize_batches, to_ddl({**keys, **dict.fromkeys(metrics, "bigint")})
    )


def _number_malformed_lines(scan_results: DataFrame) -> DataFrame:
    blocks = scan_results.groupBy("path", "block").agg(
        F.sum("lines").alias("lines"), F.max("last").alias("last")
    )
    offset = F.sum("lines").over(Window.partitionBy("path").orderBy("block")) - col(
        "last"
    )
    malformed = scan_results.filter("reason IS NOT NULL").drop("lines", "last")
    numbered = malformed.join(
        blocks.withColumn("shift", offset), ["path", "block"]
    ).selectExpr(
        "file_id",
        "position + shift AS line_no",
        "reason",
        "field_count",
        "line AS line_text",
    )
    return numbered.filter("line_no > 1")
