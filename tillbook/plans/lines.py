"""The silver table of record, written by loads, backfills, merges and the export watcher."""

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillbook.operators.changes import (
    VERSION_COLUMNS,
    change_version,
    get_latest_changes,
)
from tillbook.operators.joins import Lookup, join_lookups
from tillbook.operators.rows import union_all
from tillbook.operators.sieve import split_by_possible_match
from tillbook.operators.sizes import fits_broadcast
from tillbook.schemas import CHANGES, SILVER, Columns
from tillbook.sources.files import StateFile
from tillbook.sources.scratch import spool
from tillbook.sources.warehouse import MONTH, SILVER_TABLE, SILVER_VIEW, Warehouse


class LineTable:
    """Cleaned order lines partitioned by order month, with a change log of every merge.

    The log records added lines (``sign`` 1), removed lines (-1) and tombstones for changes that
    left no line (0). Its version columns are used to detect stale, late-arriving changes. It is a
    write-ahead log, so the next writer can complete an interrupted merge, and downstream tables can
    be updated incrementally from its deltas.

    Any other kind of write starts a new ``generation``, which forces consumers to fully rebuild.
    """

    def __init__(
        self, warehouse: Warehouse, name: str = SILVER_TABLE, columns: Columns = SILVER
    ):
        self.warehouse = warehouse
        self.name = name
        self._columns = list(columns)
        self.table = warehouse.table(name, columns, MONTH)
        version_schema = {column: CHANGES[column] for column in VERSION_COLUMNS}
        log_schema = {**columns, **version_schema, "sign": "int", "merge_no": "bigint"}
        self.log = warehouse.table(f"{name}_changes", log_schema, "merge_no")
        self._state = StateFile(warehouse.spark, warehouse.folder(f"state.{name}"))

    def read(self) -> DataFrame:
        return self.table.read_or_empty()

    def position(self) -> tuple[str, int]:
        """Complete any interrupted merge, then return the generation and merge count."""
        state = self._state.read()
        if state.get("merging"):
            self._apply(state["merges"], resumed=True)
        return state.get("generation", "first"), state.get("merges", 0)

    def logged(self, after: int = 0) -> DataFrame:
        """Return the change log entries with a merge number greater than ``after``."""
        return self.log.read_partitions(range(after + 1, self.position()[1] + 1))

    def replace(self, lines: DataFrame) -> DataFrame:
        """Overwrite the table with ``lines``, discarding earlier corrections and the change log."""
        self.table.replace(lines)
        self._new_generation(merges=0, merging=False)
        self.log.clear()
        return self._publish()

    def replace_months(self, lines: DataFrame) -> None:
        """Overwrite the month partitions present in ``lines`` without reading or writing others."""
        self.position()
        self._new_generation()
        self.table.replace_partitions(lines)
        self._publish()

    def append_once(self, lines: DataFrame, batch_id: str) -> None:
        """Append ``lines`` idempotently, skipping a replay of the most recent ``batch_id``.

        The load timestamp is saved first, so a retry can identify rows from an interrupted attempt.
        """
        self.position()
        state = self._state.read()
        is_retry = state.get("delivery") == batch_id
        if is_retry and state["delivered"]:
            return
        timestamp = state["stamp"] if is_retry else datetime.now(UTC).isoformat()
        self._new_generation(delivery=batch_id, stamp=timestamp, delivered=False)
        loaded_at = lit(datetime.fromisoformat(timestamp))
        lines = lines.withColumn("loaded_at", loaded_at)
        if is_retry:
            months = [row[MONTH] for row in lines.select(MONTH).distinct().collect()]
            existing = self.table.read_partitions(months).filter(
                col("loaded_at") != loaded_at
            )
            self.table.replace_partitions(existing.unionByName(lines))
        else:
            self.table.append(lines)
        self._state.update(delivered=True)
        self._publish()

    def merge(self, changes: DataFrame) -> None:
        """Apply the latest change for each row ID if it is newer than any already applied."""
        min_row_id, max_row_id = changes.agg(F.min("row_id"), F.max("row_id")).first()
        merge_no = self.position()[1] + 1
        if min_row_id is None:
            return
        # Row IDs are sequential, so Parquet min/max statistics let the scan skip most stored lines.
        in_range = col("row_id").between(min_row_id, max_row_id)
        applied = self.logged().filter(in_range & (col("sign") >= 0))
        applied = applied.select(
            col("row_id").alias("known_id"), change_version().alias("known_version")
        )
        is_stale = (col("row_id") == col("known_id")) & (
            change_version() <= col("known_version")
        )
        new_changes = get_latest_changes(changes).join(applied, is_stale, "left_anti")
        new_changes = spool(
            new_changes.selectExpr(
                *self._columns, *VERSION_COLUMNS, "int(is_live) AS sign"
            )
        )
        changed_ids = Lookup(new_changes.select("row_id"), ["row_id"], "left_semi")
        existing = self.read().filter(in_range)
        if not fits_broadcast(changed_ids.table):
            existing, _ = split_by_possible_match(existing, changed_ids)
        retractions = join_lookups(existing, changed_ids).withColumn("sign", lit(-1))
        self.log.write_partition(
            union_all([new_changes, retractions]).hint("rebalance"), merge_no
        )
        self._state.update(merges=merge_no, merging=True)
        self._apply(merge_no, resumed=False)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the table and its change log by applying ``transform`` to each."""
        self.position()
        self._new_generation()
        for table in (self.table, self.log):
            if table.exists():
                table.replace(transform(table.read()))
        self._publish()

    def _apply(self, merge_no: int, resumed: bool) -> None:
        """Rewrite month partitions with updates or deletes; append to those with only inserts."""
        entries = self.log.read_partitions([merge_no])
        min_signs = entries.filter("sign != 0").groupBy(MONTH).min("sign").collect()
        rewrite_months = [month for month, sign in min_signs if sign < 0 or resumed]
        needs_rewrite = coalesce(MONTH, lit("")).isin(
            [month or "" for month in rewrite_months]
        )
        upserts = entries.filter("sign = 1").select(*self._columns)
        if rewrite_months:
            changed_ids = Lookup(entries.select("row_id"), ["row_id"], "left_anti")
            existing = self.table.read_partitions(rewrite_months)
            new_lines = upserts.filter(needs_rewrite)
            if fits_broadcast(changed_ids.table):
                unchanged = join_lookups(existing, changed_ids)
                self.table.replace_partitions(
                    unchanged.unionByName(new_lines), rewrite_months
                )
            else:
                candidates, unmatched = split_by_possible_match(existing, changed_ids)
                merged = join_lookups(candidates, changed_ids).unionByName(new_lines)
                self.table.rewrite_partitions(unmatched, merged, rewrite_months)
        if len(rewrite_months) < len(min_signs) or not self.table.exists():
            self.table.append(upserts.filter(~needs_rewrite))
        self._state.update(merging=False)
        self._publish()

    def _new_generation(self, **state: object) -> None:
        self._state.update(generation=uuid.uuid4().hex, **state)

    def _publish(self) -> DataFrame:
        published = self.warehouse.publish_table(self.name)
        if self.name == SILVER_TABLE:
            query = f"SELECT {', '.join(SILVER)} FROM {self.warehouse.catalog_name(self.name)}"
            self.warehouse.publish_view(SILVER_VIEW, query)
        return published
