"""Streaming alerts for margin anomalies and overdue unshipped order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    timestamp_micros,
    unix_micros,
    when,
)

from tillbook.functions.money import to_cents, exact_mean
from tillbook.functions.periods import SECONDS_PER_DAY, period_number, utc_date
from tillbook.operators.cleaning import STANDARD_SHIPPING_DAYS, clean_lines
from tillbook.operators.joins import Lookup, join_lookups
from tillbook.operators.rows import explode_records
from tillbook.quality.data_tests import margin_out_of_range
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.job import DeduplicatingJob, SeededJob, StreamJob

# Alert when a margin is at least this many percentage points below the product's baseline.
MARGIN_SHORTFALL_THRESHOLD = 30

SHIPPING_TIMEOUT_SECONDS = STANDARD_SHIPPING_DAYS * SECONDS_PER_DAY


class MarginAlerts(DeduplicatingJob, SeededJob):
    """Appends an alert for each incoming line whose margin is out of range or far below baseline.

    A product's baseline (``usual_margin``) is its mean margin in silver before the feed starts.
    """

    name = "margin_alerts"

    COLUMNS = {
        "update_id": "bigint",
        "row_id": "bigint",
        "product_id": "string",
        "profit_margin_pct": "double",
        "usual_margin": "double",
        "reason": "string",
    }

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        baseline_columns = {
            name: self.COLUMNS[name] for name in ("product_id", "usual_margin")
        }
        self.usual_margins = warehouse.table("live.usual_margins", baseline_columns)
        self.alerts = self.batch_table("audit.margin_alerts", self.COLUMNS)

    def seed(self, lines_df: DataFrame) -> None:
        if not self.usual_margins.exists():
            mean_margin = exact_mean("profit_margin_pct").alias("usual_margin")
            self.usual_margins.replace(lines_df.groupBy("product_id").agg(mean_margin))

    def plan(self, source_df: DataFrame) -> DataFrame:
        upserts_df = source_df.filter(
            "change_type != 'delete' AND order_id IS NOT NULL"
        )
        lines_df = clean_lines(upserts_df, keep=["update_id", "received_at"])
        day = utc_date("received_at").alias("day")
        return lines_df.select(
            "update_id", "row_id", "product_id", "profit_margin_pct", day
        )

    def store_new(self, df: DataFrame, batch_id: int) -> None:
        """Write alerts. Baselines are joined here since a streaming join cannot split skewed keys."""
        shortfall = to_cents("usual_margin") - to_cents("profit_margin_pct")
        reason = when(margin_out_of_range("profit_margin_pct"), "out_of_range").when(
            shortfall >= MARGIN_SHORTFALL_THRESHOLD * 100, "below_usual"
        )
        joined_df = join_lookups(df, Lookup(self.usual_margins.read(), ["product_id"]))
        alerts_df = joined_df.withColumn("reason", reason).filter("reason IS NOT NULL")
        self.alerts.write_partition(alerts_df, batch_id)

    def report(self) -> DataFrame:
        return self.alerts.read_or_empty().select(*self.COLUMNS)


class UnshippedLines(StreamJob):
    """Maintains a table of new lines that were not resolved (shipped or deleted) within five days.

    A resolving event may arrive before the insert or long after the deadline, and must still
    retract the alert. The job therefore uses two tables instead of state timeouts: one for pending
    lines and one for each line's resolution times.

    Event time is bucketed into slots the length of the shipping timeout. A line's shipping window
    then spans two adjacent slots, so only its last resolution in the first slot and its first in
    the second matter. This allows an equi-join with one row per key, and each batch rewrites only
    the affected slot partitions.
    """

    name = "unshipped_lines"

    COLUMNS = {
        "update_id": "bigint",
        "row_id": "bigint",
        "order_id": "string",
        "placed_at": "timestamp",
        "deadline": "timestamp",
        "slot": "bigint",
    }
    _ACTIVITY_COLUMNS = {
        "row_id": "bigint",
        "first_settled": "timestamp",
        "last_settled": "timestamp",
        "last_changed": "timestamp",
        "slot": "bigint",
    }

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.activity = warehouse.table(
            "live.line_activity", self._ACTIVITY_COLUMNS, "slot"
        )
        self.waits = warehouse.table("live.waiting_lines", self.COLUMNS, "slot")
        self.overdue = warehouse.table("live.overdue_lines", self.COLUMNS, "slot")

    def plan(self, source_df: DataFrame) -> DataFrame:
        return source_df.select(
            "update_id",
            "row_id",
            "order_id",
            "changed_at",
            expr("change_type = 'insert' AND ship_date IS NULL AS opens"),
            expr("change_type = 'delete' OR ship_date IS NOT NULL AS settles"),
            period_number("changed_at", SHIPPING_TIMEOUT_SECONDS).alias("slot"),
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        slots = set(batch_df.agg(collect_set("slot")).first()[0])
        if not slots:
            return
        self._record_activity(batch_df)
        known_slots = set(map(int, self.activity.partitions()))
        # Lines in the previous latest slot can become overdue just because event time advanced.
        slots.update(sorted(known_slots - slots)[-1:])
        affected_slots = {slot - offset for slot in slots for offset in (0, 1)}

        deadline = timestamp_micros(
            unix_micros("changed_at") + SHIPPING_TIMEOUT_SECONDS * 10**6
        )
        with_deadline_df = batch_df.withColumns(
            {"placed_at": col("changed_at"), "deadline": deadline}
        )
        new_pending_df = with_deadline_df.filter("opens").select(*self.COLUMNS)
        pending_df = new_pending_df.unionByName(
            self.waits.read_partitions(affected_slots)
        )
        activity_df = self.activity.read_partitions(
            affected_slots | {slot + 1 for slot in slots}
        )
        self.waits.replace_partitions(
            _filter_unresolved(pending_df, activity_df).distinct(), affected_slots
        )

        max_event_time = (
            self.activity.read_partitions([max(known_slots)])
            .agg(F.max("last_changed"))
            .scalar()
        )
        overdue_df = self.waits.read_partitions(affected_slots).filter(
            col("deadline") < max_event_time
        )
        self.overdue.replace_partitions(overdue_df, affected_slots)

    def report(self) -> DataFrame:
        return self.overdue.read_or_empty().drop("slot")

    def _record_activity(self, batch_df: DataFrame) -> None:
        """Append event times per line and slot. Retries are safe: readers only take min and max."""
        resolved_at = when(col("settles"), col("changed_at"))
        self.activity.append(
            batch_df.groupBy("row_id", "slot").agg(
                F.min(resolved_at).alias("first_settled"),
                F.max(resolved_at).alias("last_settled"),
                F.max("changed_at").alias("last_changed"),
            )
        )


def _filter_unresolved(pending_df: DataFrame, activity_df: DataFrame) -> DataFrame:
    slot_records = (
        {"slot": col("slot"), "in_slot": col("last_settled"), "in_next": None},
        {"slot": col("slot") - 1, "in_slot": None, "in_next": col("first_settled")},
    )
    resolutions_df = (
        activity_df.filter("first_settled IS NOT NULL")
        .select("row_id", explode_records(slot_records))
        .groupBy("row_id", "slot")
        .agg(F.max("in_slot").alias("in_slot"), F.min("in_next").alias("in_next"))
    )
    return (
        join_lookups(pending_df, Lookup(resolutions_df, ["row_id", "slot"]))
        .filter("(in_slot >= placed_at OR in_next <= deadline) IS NOT TRUE")
        .select(*pending_df.columns)
    )
