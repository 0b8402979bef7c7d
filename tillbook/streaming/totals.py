"""Streaming aggregations by hour, by 24-hour sliding window and by customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
    window,
    zeroifnull,
)

from tillbook.functions.money import sum_limbs, exact_total, from_limbs, to_limbs, total
from tillbook.functions.periods import utc_date
from tillbook.operators.cleaning import clean_lines
from tillbook.operators.rows import explode_records, union_all
from tillbook.plans.incremental import IncrementalConsumer, IncrementalStep
from tillbook.plans.lines import LineTable
from tillbook.quality.gates import ROW_CHECKS, row_failure_conditions
from tillbook.schemas import SILVER
from tillbook.sources.tables import Table
from tillbook.sources.warehouse import MONTH, Warehouse
from tillbook.streaming.job import DeduplicatingJob, SeededJob

LATE_AFTER = "INTERVAL 1 HOUR"


class HourlyRevenue(DeduplicatingJob):
    """Aggregates inserted lines by region and UTC event hour, however late they arrive."""

    name = "hourly_revenue"
    keys = dict(
        window_start="timestamp", region="string", order_id="string", update_id="bigint"
    )

    COLUMNS = {
        "window_start": "timestamp",
        "region": "string",
        "line_count": "bigint",
        "order_count": "bigint",
        "revenue": "double",
        "profit": "double",
        "late_lines": "bigint",
        "batch_id": "bigint",
    }

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = warehouse.table("live.hourly_revenue", self.COLUMNS)

    def plan(self, source_df: DataFrame) -> DataFrame:
        """Explode each line into two records, because distinct order counts are not additive.

        One record is keyed by the change and carries the amounts; the other is keyed by the order
        within its hour and region. Both are deduplicated in a single pass, on keys granular enough
        to spread a high-volume hour across all tasks.
        """
        inserts_df = source_df.filter("change_type = 'insert' AND order_id IS NOT NULL")
        lines_df = clean_lines(
            inserts_df, keep=["update_id", "changed_at", "received_at"]
        )
        lines_df = lines_df.withColumn(
            "is_late", expr(f"received_at > changed_at + {LATE_AFTER}")
        )
        change_cols = {
            name: col(name) for name in ("update_id", "sales", "profit", "is_late")
        }
        records = (
            {"day": utc_date("received_at"), "order_id": None, **change_cols},
            {
                "day": utc_date("changed_at"),
                "order_id": lines_df.order_id,
                **dict.fromkeys(change_cols),
            },
        )
        windowed_df = lines_df.withColumn(
            "window_start", window("changed_at", "1 hour")["start"]
        )
        return windowed_df.select("window_start", "region", explode_records(records))

    def store_new(self, df: DataFrame, batch_id: int) -> None:
        deltas_df = df.selectExpr(
            "window_start",
            "region",
            "int(update_id IS NOT NULL) AS line_count",
            "int(order_id IS NOT NULL) AS order_count",
            "sales AS revenue",
            "profit",
            "int(is_late) AS late_lines",
        )
        grouped = _union_with_stored_totals(self.table, deltas_df, batch_id).groupBy(
            "window_start", "region"
        )
        counts = (
            total(name).alias(name)
            for name in ("line_count", "order_count", "late_lines")
        )
        amounts = (exact_total(name).alias(name) for name in ("revenue", "profit"))
        self.table.replace(
            grouped.agg(*counts, *amounts, F.max("batch_id").alias("batch_id"))
        )

    def report(self) -> DataFrame:
        return self.table.read_or_empty().drop("batch_id")


class QualityMonitor(DeduplicatingJob):
    """Tracks the failure rate of each row check over a 24-hour window sliding every 6 hours."""

    name = "quality_monitor"

    COLUMNS = {
        "window_start": "timestamp",
        "check_name": "string",
        "line_count": "bigint",
        "failing_lines": "bigint",
        "failing_share": "double",
        "batch_id": "bigint",
    }

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = warehouse.table("audit.feed_quality", self.COLUMNS)

    def plan(self, source_df: DataFrame) -> DataFrame:
        metadata_cols = ["update_id", "received_at"]
        lines_df = clean_lines(
            source_df.filter("change_type != 'delete'"), keep=metadata_cols
        )
        failure_flags = (
            cond.alias(name) for name, cond in row_failure_conditions().items()
        )
        return lines_df.select(
            *metadata_cols, *failure_flags, utc_date("received_at").alias("day")
        )

    def store_new(self, df: DataFrame, batch_id: int) -> None:
        deltas_df = (
            df.groupBy(window("received_at", "24 hours", "6 hours"))
            .agg(
                count("*").alias("line_count"),
                *(count_if(c).alias(c) for c in ROW_CHECKS),
            )
            .withColumn("window_start", col("window.start"))
            .unpivot(
                ["window_start", "line_count"],
                [*ROW_CHECKS],
                "check_name",
                "failing_lines",
            )
        )
        grouped = _union_with_stored_totals(self.table, deltas_df, batch_id).groupBy(
            "window_start", "check_name"
        )
        counts = (F.sum(name).alias(name) for name in ("line_count", "failing_lines"))
        failure_rate = (F.sum("failing_lines") / F.sum("line_count")).alias(
            "failing_share"
        )
        self.table.replace(
            grouped.agg(*counts, failure_rate, F.max("batch_id").alias("batch_id"))
        )

    def report(self) -> DataFrame:
        return self.table.read_or_empty().drop("batch_id")


def _union_with_stored_totals(
    table: Table, deltas_df: DataFrame, batch_id: int
) -> DataFrame:
    """Union the stored totals with ``deltas_df``, unless the batch has already been applied.

    The table grows with the time range covered rather than feed volume, so rewriting it is cheap.
    """
    stored_df = table.read_or_empty()
    last_batch_id = stored_df.agg(coalesce(F.max("batch_id"), lit(-1))).scalar()
    batch_df = deltas_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
    return union_all([stored_df, batch_df.filter(last_batch_id < batch_id)])


class CustomerTotals(SeededJob, IncrementalConsumer):
    """Maintains customer lifetime totals as lines are inserted, updated, reassigned and deleted.

    The job owns a narrow copy of the line table, so it can run alongside the silver writer. That
    copy supplies the previous values for each change, and totals are adjusted by the delta. A batch
    does not read a customer's other lines and writes only the affected totals.
    """

    name = "customer_totals"

    _LEDGER = ("row_id", MONTH, "customer_id", "sales", "profit", "is_loss_making")
    _SHOWN = (
        "customer_id",
        "line_count",
        "loss_lines",
        "lifetime_sales",
        "lifetime_profit",
    )

    def __init__(self, warehouse: Warehouse):
        columns = {name: SILVER[name] for name in self._LEDGER}
        IncrementalConsumer.__init__(
            self, LineTable(warehouse, "live.customer_ledger", columns), self.name
        )
        self.totals = self._log("customer_totals", ["customer_id"])

    def seed(self, lines_df: DataFrame) -> None:
        if not self.exists():
            self.lines.replace(lines_df.select(*self._LEDGER))
            self.catch_up()

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.merge(batch_df)

    def report(self) -> DataFrame:
        """Return the totals for customers with at least one line."""
        return self.totals.read().filter("line_count > 0").select(*self._SHOWN)

    def _move(self, changes_df: DataFrame, step: IncrementalStep) -> None:
        sign = col("sign")
        amount_cols = ("sales", "profit")
        deltas_df = changes_df.filter("customer_id IS NOT NULL").select(
            "customer_id",
            sign.alias("line_count"),
            when(col("is_loss_making"), sign).alias("loss_lines"),
            *(to_limbs(name, weight=sign).alias(name) for name in amount_cols),
        )
        stored_dfs = step.stored(self.totals, deltas_df.select("customer_id"))
        totals_df = (
            union_all([deltas_df, *stored_dfs])
            .groupBy("customer_id")
            .agg(
                *(total(name).alias(name) for name in ("line_count", "loss_lines")),
                *(sum_limbs(name).alias(name) for name in amount_cols),
            )
        )
        lifetime_cols = {
            f"lifetime_{name}": zeroifnull(from_limbs(name)) for name in amount_cols
        }
        self.totals.write(totals_df.withColumns(lifetime_cols), step.target)

    def _publish(self) -> None:
        self.totals.publish(self._SHOWN, "line_count > 0")
