"""Streaming ingestion of CSV exports from bronze through gold, and of changes into silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from tillbook.functions.money import total
from tillbook.functions.periods import utc_date
from tillbook.operators.changes import change_version
from tillbook.operators.cleaning import clean_lines, drop_null_keys
from tillbook.operators.joins import Lookup, join_lookups
from tillbook.plans.bronze import publish_staging_view
from tillbook.plans.gold import build_gold
from tillbook.plans.incremental import IncrementalGold, refresh_incremental_gold
from tillbook.plans.lines import LineTable
from tillbook.quality import gates
from tillbook.schemas import SILVER
from tillbook.session import run_concurrently
from tillbook.sources import csv_exports
from tillbook.sources.scratch import spool
from tillbook.sources.warehouse import INGESTED_TABLE, Warehouse
from tillbook.streaming.feed import create_file_stream_reader
from tillbook.streaming.job import DeduplicatingJob, SeededJob, StreamJob

_GATE_RESULT_COLUMNS = {
    "file_id": "string",
    "accepted": "boolean",
    "failed_checks": "string",
}


def read_export_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the text lines of the CSV exports arriving in ``folder``.

    Each batch includes all new files so that the shards of an export are validated together.
    """
    return csv_exports.decode_lines(
        create_file_stream_reader(spark).text(folder, lineSep=csv_exports.LINE_FEED)
    )


class ExportIngest(StreamJob):
    """Appends each export in ``folder`` that passes the raw quality gate to bronze exactly once."""

    name = "export_ingest"

    def __init__(
        self, warehouse: Warehouse, folder: str, minimum_rows: int = gates.MINIMUM_ROWS
    ):
        super().__init__(warehouse)
        self._folder = folder
        self._minimum_rows = minimum_rows
        self.source = read_export_stream(warehouse.spark, folder)
        self.verdicts = self.batch_table("audit.ingested_files", _GATE_RESULT_COLUMNS)
        self.bronze = warehouse.table(INGESTED_TABLE)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        empty_files = csv_exports.find_empty_files(self.warehouse.spark, self._folder)
        summaries_df = csv_exports.summarize_exports(
            csv_exports.with_positions(batch_df), empty_files
        )
        prior_df = self.verdicts.read_or_empty().filter(col("batch_id") < batch_id)
        already_reported = expr("file_id = earlier_id AND record_count = 0")
        new_df = summaries_df.join(
            prior_df.selectExpr("file_id AS earlier_id"), already_reported, "left_anti"
        )
        results_df = spool(gates.add_file_check_results(new_df, self._minimum_rows))
        records_df = csv_exports.read_records(batch_df, results_df.filter("accepted"))
        self.bronze.write_partition(records_df, batch_id)
        self.verdicts.write_partition(
            results_df.select(*_GATE_RESULT_COLUMNS).distinct(), batch_id
        )
        publish_staging_view(self.warehouse)

    def report(self) -> DataFrame:
        """Return one row per processed export with its row, order and unit counts in bronze."""
        records_df = self.bronze.read_or_empty()
        load_stats_df = records_df.groupBy("file_id").agg(
            count("*").alias("rows_loaded"),
            count_distinct("order_id").alias("order_count"),
            total("quantity").alias("units"),
        )
        exports_df = self.verdicts.read_or_empty().select("file_id", "accepted")
        return exports_df.join(load_stats_df, "file_id", "left").fillna(0)


class ExportsToGold(ExportIngest):
    """Ingests exports, appends those that pass the cleaned-data gate to silver and rebuilds gold.

    A new order changes all of its customer's earlier fact rows, so gold cannot be appended to.
    If rebuilding on every delivery is too expensive, set ``with_gold=False`` and schedule the
    rebuild separately.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        folder: str,
        minimum_rows: int = gates.MINIMUM_ROWS,
        with_gold: bool = True,
    ):
        super().__init__(warehouse, folder, minimum_rows)
        self._with_gold = with_gold
        self.silver = LineTable(warehouse)
        self.cleaned_verdicts = self.batch_table(
            "audit.cleaned_files", _GATE_RESULT_COLUMNS
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store_batch(batch_df, batch_id)
        lines_df = clean_lines(
            self.bronze.read_partitions([batch_id]), keep=["file_id"]
        )
        results_df = gates.validate_cleaned_files(lines_df, self._minimum_rows)
        self.cleaned_verdicts.write_partition(results_df, batch_id)
        accepted_df = self.cleaned_verdicts.read_partitions([batch_id]).filter(
            "accepted"
        )
        if (
            accepted_df.isEmpty()
            and self.warehouse.table("gold.fact_profitability").exists()
        ):
            return
        valid_df = join_lookups(
            drop_null_keys(lines_df), Lookup(accepted_df, ["file_id"], "left_semi")
        )
        self.silver.append_once(valid_df.select(*SILVER), f"{self.name} {batch_id}")
        if self._with_gold:
            build_gold(self.warehouse, self.silver.read())
            refresh_incremental_gold(self.warehouse)


class LineCleaner(DeduplicatingJob):
    """Cleans and deduplicates inserted and updated lines, then routes them to silver or quarantine.

    ``silver.arrived_lines`` is a history of every valid version of a line. Unlike the main silver
    table, which ``SilverUpsert`` maintains, it has no downstream models.
    """

    name = "line_cleaner"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        columns = {"update_id": "bigint", **SILVER}
        self.silver = self.batch_table("silver.arrived_lines", columns)
        self.quarantine = self.batch_table(
            "quarantine.arrived_lines", {**columns, "failed_checks": "string"}
        )

    def plan(self, source_df: DataFrame) -> DataFrame:
        upserts_df = source_df.filter("change_type != 'delete'").withColumn(
            "day", utc_date("received_at")
        )
        lines_df = clean_lines(upserts_df, keep=["update_id", "day"])
        return gates.route_lines(lines_df).drop("destination")

    def store_new(self, df: DataFrame, batch_id: int) -> None:
        valid_df = df.filter("failed_checks = ''").drop("failed_checks")
        writes = [
            lambda: self.silver.write_partition(valid_df, batch_id),
            lambda: self.quarantine.write_partition(
                df.filter("failed_checks != ''"), batch_id
            ),
        ]
        run_concurrently(self.warehouse.spark, writes)

    def report(self) -> DataFrame:
        """Return silver and quarantined lines with their ``destination`` and ``failed_checks``."""
        return gates.union_routed_lines(
            self.silver.read_or_empty(), self.quarantine.read_or_empty()
        )


class SilverUpsert(SeededJob):
    """Merges each batch of changes into silver and updates incremental gold if ``with_gold``.

    New changes are identified by the versions in the silver change log, so the stream is stateless.
    """

    name = "silver_upsert"

    def __init__(self, warehouse: Warehouse, with_gold: bool = True):
        super().__init__(warehouse)
        self.lines = LineTable(warehouse)
        self._target = IncrementalGold(warehouse) if with_gold else self.lines

    def seed(self, lines_df: DataFrame) -> None:
        if not self.lines.table.exists():
            self.lines.replace(lines_df)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._target.merge(batch_df)

    def report(self) -> DataFrame:
        """Return the latest change per ``row_id`` in the feed, with its current line if any."""
        applied_df = self.lines.logged().filter("sign >= 0")
        latest_df = applied_df.groupBy("row_id").agg(
            F.max(change_version()).alias("winner")
        )
        line_cols = (
            "order_id",
            "order_date",
            "ship_date",
            "quantity",
            "sales",
            "profit",
        )
        change_exprs = (
            "row_id",
            "winner.update_id",
            "winner.changed_at",
            "order_id IS NOT NULL is_live",
        )
        return latest_df.join(self.lines.read(), "row_id", "left").selectExpr(
            *change_exprs, *line_cols
        )
