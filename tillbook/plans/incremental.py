"""Gold tables in the ``live`` layer, maintained incrementally from the silver change log.

Each row stores sums and counts alongside its final metrics, and a merge updates them with signed
deltas. Distinct counts and first/last dates cannot be updated by subtraction, so they are derived
from line counts. Counts per order are recomputed from the lines of the affected orders; counts per
date or customer are stored. A customer's or product's full history is never re-aggregated.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, expr, isnotnull, lit, when

from tillbook.functions.money import (
    sum_limbs,
    from_limbs,
    to_limbs,
    mean_of_limbs,
    total,
)
from tillbook.operators import facts
from tillbook.operators.dimensions import CUSTOMER_KEYS, DIMENSION_KEYS, GEOGRAPHY_KEYS
from tillbook.operators.grouping import (
    CountDistinct,
    aggregate_at_once,
    aggregate_in_steps,
)
from tillbook.operators.joins import Lookup, join_lookups, with_reliable_size_estimate
from tillbook.operators.rows import union_all
from tillbook.operators.sieve import split_by_possible_match
from tillbook.operators.sizes import fits_broadcast
from tillbook.plans.lines import LineTable
from tillbook.session import run_concurrently
from tillbook.sources.files import StateFile
from tillbook.sources.scratch import short_lived, spool
from tillbook.sources.upsert_log import UpsertLog
from tillbook.sources.warehouse import Warehouse

PROFITABILITY = "fact_profitability"
KEYS = {**DIMENSION_KEYS, PROFITABILITY: facts.PROFITABILITY_KEYS}

# The measures summed by each model, and their decimal places if not the default of two.
_COMMON_MEASURES = ("sales", "profit", "profit_margin_pct")
_MEASURES_BY_MODEL = {
    "dim_customers": _COMMON_MEASURES,
    "dim_products": (*_COMMON_MEASURES, "discount"),
    "dim_geography": _COMMON_MEASURES,
    PROFITABILITY: (*_COMMON_MEASURES, "discount", "discounted_sales", "days_to_ship"),
}
_DECIMAL_PLACES = {"discount": 4, "days_to_ship": 1}
# Join keys whose number of dimension rows determines a line's fan-out in the fact tables.
_DIMENSION_BY_KEY = {"customer_id": "dim_customers", "product_id": "dim_products"}


@dataclass(frozen=True)
class IncrementalStep:
    """An update from merge ``done`` to merge ``target``, or a full rebuild if ``done`` is None."""

    done: int | None
    target: int

    def stored(self, log: UpsertLog, keys: DataFrame) -> list[DataFrame]:
        """Return the rows of ``log`` for ``keys`` before this step, as a list of union inputs."""
        return [] if self.done is None else [log.read(self.done, keys.distinct())]


class IncrementalConsumer(ABC):
    """Base class for tables derived from a ``LineTable`` and refreshed incrementally on demand.

    Each step reads its tables as of the previous step, so an interrupted step is safe to retry.
    """

    def __init__(self, lines: LineTable, name: str):
        self.lines = lines
        self.warehouse = lines.warehouse
        self._progress = StateFile(
            self.warehouse.spark, self.warehouse.folder(f"state.{name}")
        )
        self._logs = []

    def exists(self) -> bool:
        """Return whether the tables have been built at least once."""
        return bool(self._progress.read())

    def merge(self, changes: DataFrame) -> None:
        """Merge a batch of changes into the source table and refresh the derived tables."""
        self.lines.merge(changes)
        self.catch_up()

    def catch_up(self) -> None:
        """Apply the merges since the last call, or fully rebuild after any other kind of write."""
        (generation, merge_count), progress = (
            self.lines.position(),
            self._progress.read(),
        )
        if progress.get("generation") != generation:
            run_concurrently(self.warehouse.spark, (log.reset for log in self._logs))
            with short_lived():
                self._move(
                    self.lines.read().withColumn("sign", lit(1)),
                    IncrementalStep(None, merge_count),
                )
        elif progress["merges"] < merge_count:
            deltas = self.lines.logged(progress["merges"]).filter("sign != 0")
            self._move(deltas, IncrementalStep(progress["merges"], merge_count))
        self._progress.update(generation=generation, merges=merge_count)
        for log in self._logs:
            log.compact_if_due()
        self._publish()

    def _log(self, name: str, keys: Sequence[str]) -> UpsertLog:
        self._logs.append(UpsertLog(self.warehouse, f"live.{name}", keys))
        return self._logs[-1]

    @abstractmethod
    def _move(self, deltas: DataFrame, step: IncrementalStep) -> None:
        """Upsert the rows affected by ``deltas``, whose ``sign`` marks lines added or removed."""

    @abstractmethod
    def _publish(self) -> None:
        """Publish the current tables to the catalog."""


class IncrementalGold(IncrementalConsumer):
    """Maintains the dimensions and the profitability fact, or the subset listed in ``models``.

    The fact requires the customer and product dimensions, because their row counts per ID determine
    each line's join fan-out. An ID's historical lines are read only when its fan-out changes.
    """

    def __init__(self, warehouse: Warehouse, models: Sequence[str] = tuple(KEYS)):
        super().__init__(LineTable(warehouse), "live_gold")
        dimensions = [name for name in models if name in DIMENSION_KEYS]
        self.tables = {name: self._log(name, KEYS[name]) for name in dimensions}
        self._dates = self._log("customer_dates", [*CUSTOMER_KEYS, "order_date"])
        self._buyers = self._log("place_customers", [*GEOGRAPHY_KEYS, "customer_id"])
        self._copies = {}
        if PROFITABILITY in models:
            self.tables[PROFITABILITY] = self._log(
                "profitability_groups", KEYS[PROFITABILITY]
            )
            self._copies = {
                key: self._log(f"{key}_rows", [key]) for key in _DIMENSION_BY_KEY
            }

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a gold table. ``fact_sales`` is a view, joined on read."""
        return self.warehouse.published(f"live.{name}")

    def _move(self, deltas: DataFrame, step: IncrementalStep) -> None:
        fanout_jobs = (
            partial(self._count_copies, key, deltas, step) for key in self._copies
        )
        affected_lines = self._entries(
            deltas, run_concurrently(self.warehouse.spark, fanout_jobs), step
        )
        update_jobs = (
            partial(self._update, name, affected_lines, deltas, step)
            for name in self.tables
        )
        run_concurrently(self.warehouse.spark, update_jobs)

    def _count_copies(
        self, key: str, deltas: DataFrame, step: IncrementalStep
    ) -> Lookup:
        """Upsert the fan-out of each ID where it changed, and return it as a ``new_<key>`` lookup."""
        log = self.tables[_DIMENSION_BY_KEY[key]]
        count_dfs = [
            df.select(*log.keys, "lines") for df in step.stored(log, deltas.select(key))
        ]
        count_dfs.append(deltas.select(*log.keys, "sign", lit(0).alias("lines")))
        line_counts = (
            union_all(count_dfs).groupBy(*log.keys).agg(*_totals("lines", "sign"))
        )
        fanouts = line_counts.groupBy(key).agg(
            expr("greatest(count_if(lines > 0), 1) AS before"),
            expr("greatest(count_if(lines + sign > 0), 1) AS copies"),
        )
        changed = fanouts.filter(f"{key} IS NOT NULL AND before != copies").drop(
            "before"
        )
        return Lookup(
            self._copies[key].write(changed, step.target).toDF(key, f"new_{key}"), [key]
        )

    def _entries(
        self, deltas: DataFrame, new_fanouts: list[Lookup], step: IncrementalStep
    ) -> DataFrame:
        """Return the lines affected by a step, scanning silver at most once.

        ``sign`` is the change in line count, ``weight`` is the change in fact row count, and
        ``present`` flags the current lines of the affected orders.
        """
        if step.done is None:
            count_columns = {"present": lit(1), "weight": self._times_counted("new")}
            return join_lookups(deltas, *new_fanouts).withColumns(count_columns)

        required_columns = sorted(
            {
                column
                for name in self.tables
                for column in KEYS[name] + _MEASURES_BY_MODEL[name]
            }
        )
        required_columns += ["order_id", "quantity", "is_loss_making"]
        orders = with_reliable_size_estimate(
            deltas.selectExpr("order_id", "1 AS present").distinct()
        )
        lookups = [Lookup(orders, ["order_id"]), *new_fanouts]
        lines = self.lines.read().select(required_columns)
        if not all(fits_broadcast(lookup.table) for lookup in lookups):
            lines, _ = split_by_possible_match(lines, *lookups)
        match_columns = ["present", *(f"new_{key}" for key in self._copies)]
        current_lines = join_lookups(lines, *lookups).dropna(
            "all", subset=match_columns
        )
        affected_lines = union_all([current_lines.withColumn("sign", lit(0)), deltas])
        old_fanouts = (
            Lookup(log.read(step.done).toDF(key, f"old_{key}"), [key])
            for key, log in self._copies.items()
        )
        before = self._times_counted("old")
        after = self._times_counted("new", "old")
        weight = when(col("sign") == 0, after - before).otherwise(col("sign") * before)
        count_columns = ("sign", "present", weight.alias("weight"))
        return spool(
            join_lookups(affected_lines, *old_fanouts).select(
                *required_columns, *count_columns
            )
        )

    def _times_counted(self, *prefixes: str) -> Column:
        """Return a line's total fan-out, using the first non-null ``<prefix>_<key>`` for each key."""
        fanouts = (
            coalesce(*(f"{prefix}_{key}" for prefix in prefixes), lit(1))
            for key in self._copies
        )
        return math.prod(fanouts, start=lit(1))

    def _update(
        self,
        name: str,
        affected_lines: DataFrame,
        deltas: DataFrame,
        step: IncrementalStep,
    ) -> None:
        keys, log = KEYS[name], self.tables[name]
        weight = col("weight" if name == PROFITABILITY else "sign")
        sums = {
            f"{m}_limbs": to_limbs(m, _DECIMAL_PLACES.get(m, 2), weight)
            for m in _MEASURES_BY_MODEL[name]
        }
        counts = {
            f"{m}_rows": when(isnotnull(m), weight) for m in _MEASURES_BY_MODEL[name]
        }
        counts |= {"lines": col("sign"), "losses": when(col("is_loss_making"), weight)}
        if name == PROFITABILITY:
            counts |= {"units": col("quantity") * weight}
            counts |= {"units_rows": when(isnotnull("quantity"), weight)}
        delta_aggs = {column: sum_limbs(limbs) for column, limbs in sums.items()}
        delta_aggs |= {column: total(count) for column, count in counts.items()}
        if step.done is None:
            changes = aggregate_in_steps(
                affected_lines, keys, delta_aggs | {"orders": CountDistinct("order_id")}
            )
        else:
            order_delta = _presence_delta(total("present"), total("sign"))
            changes = aggregate_at_once(
                affected_lines,
                [*keys, "order_id"],
                delta_aggs | {"orders": order_delta},
            )

        state_columns = [*keys, *sums, *counts, "orders"]
        state_aggs = [sum_limbs(column).alias(column) for column in sums] + _totals(
            *counts, "orders"
        )
        input_dfs = [changes.select(*state_columns)]
        if name == "dim_customers":
            input_dfs.append(self._order_dates(affected_lines, deltas, step))
            state_aggs += [
                F.min("order_date").alias("first"),
                F.max("order_date").alias("last"),
            ]
        elif name == "dim_geography":
            input_dfs.append(self._new_buyers(deltas, step))
            state_aggs += _totals("customers")
            state_columns.append("customers")
        input_dfs += [
            df.select(*state_columns)
            for df in step.stored(log, affected_lines.select(*keys))
        ]
        groups = union_all(input_dfs).groupBy(*keys).agg(*state_aggs)
        log.write(groups.withColumns(_figures(name)), step.target)

        if name == PROFITABILITY:
            sales = when(col("sales_rows") > 0, col("sales_limbs")).alias("sales_limbs")
            groups = (
                log.read().filter("lines > 0").select(*keys, *_figures(name), sales)
            )
            self.warehouse.table(f"live.{name}").replace(
                facts.with_running_revenue(groups)
            )

    def _order_dates(
        self, affected_lines: DataFrame, deltas: DataFrame, step: IncrementalStep
    ) -> DataFrame:
        """Update and return the affected customers' order dates, at most one row each per day."""
        dates = _update_line_counts(self._dates, deltas, step)
        if step.done is not None:
            dates = self._dates.read(
                keys=affected_lines.select(*CUSTOMER_KEYS).distinct()
            )
        return dates.filter("lines > 0").select(*self._dates.keys)

    def _new_buyers(self, deltas: DataFrame, step: IncrementalStep) -> DataFrame:
        """Return customer count deltas by location: 1 per customer gained, -1 per customer lost."""
        line_counts = _update_line_counts(
            self._buyers, deltas.filter("customer_id IS NOT NULL"), step
        )
        customer_delta = _presence_delta(col("lines"), col("sign")).alias("customers")
        return line_counts.select(*GEOGRAPHY_KEYS, customer_delta)

    def _publish(self) -> None:
        for name in self.tables.keys() & DIMENSION_KEYS:
            self.tables[name].publish([*KEYS[name], *_figures(name)], "lines > 0")
        if PROFITABILITY in self.tables:
            self.warehouse.publish_table(f"live.{PROFITABILITY}")
            self.warehouse.publish_table(self.lines.name)
            names = (self.lines.name, "live.dim_customers", "live.dim_products")
            lines, customers, products = map(self.warehouse.catalog_name, names)
            self.warehouse.publish_view(
                "live.fact_sales",
                f"""SELECT {", ".join(facts.SALES_COLUMNS)} FROM {lines}
                LEFT JOIN (SELECT customer_id, total_orders customer_total_orders FROM {customers})
                    USING (customer_id)
                LEFT JOIN (SELECT product_id FROM {products}) USING (product_id)""",
            )


def refresh_incremental_gold(warehouse: Warehouse) -> None:
    """Bring the incremental gold tables up to date with silver, if they exist."""
    if (incremental_gold := IncrementalGold(warehouse)).exists():
        incremental_gold.catch_up()


def _update_line_counts(
    log: UpsertLog, deltas: DataFrame, step: IncrementalStep
) -> DataFrame:
    """Upsert and return each affected key's line count (``lines``) and net change (``sign``)."""
    count_dfs = [df.drop("sign") for df in step.stored(log, deltas.select(*log.keys))]
    count_dfs.append(deltas.select(*log.keys, "sign", col("sign").alias("lines")))
    line_counts = union_all(count_dfs).groupBy(*log.keys).agg(*_totals("lines", "sign"))
    return log.write(line_counts, step.target)


def _presence_delta(new_count: Column, delta: Column) -> Column:
    """Return 1 if ``delta`` raised the count from zero, -1 if it reduced it to zero, else 0."""
    return (new_count > 0).cast("int") - (new_count - delta > 0).cast("int")


def _totals(*columns: str) -> list[Column]:
    return [total(column).alias(column) for column in columns]


def _measure_sum(measure: str) -> Column:
    scale = _DECIMAL_PLACES.get(measure, 2)
    return when(col(f"{measure}_rows") > 0, from_limbs(f"{measure}_limbs", scale))


def _measure_mean(measure: str, round_to: int = 2) -> Column:
    scale = _DECIMAL_PLACES.get(measure, 2)
    return mean_of_limbs(f"{measure}_limbs", col(f"{measure}_rows"), scale, round_to)


def _figures(name: str) -> dict[str, Column]:
    """Return a model's output metrics, computed from its sums and counts."""
    if name == "dim_customers":
        return {
            "total_orders": col("orders"),
            "lifetime_sales": _measure_sum("sales"),
            "lifetime_profit": _measure_sum("profit"),
            "avg_profit_margin": _measure_mean("profit_margin_pct"),
            "loss_making_orders": col("losses"),
            "first_order_date": col("first"),
            "last_order_date": col("last"),
            "customer_lifespan_days": datediff("last", "first").cast("bigint"),
        }
    if name == "dim_products":
        return {
            "times_ordered": col("orders"),
            "avg_selling_price": _measure_mean("sales"),
            "avg_discount_given": _measure_mean("discount"),
            "avg_profit_margin": _measure_mean("profit_margin_pct"),
            "total_profit_generated": _measure_sum("profit"),
            "times_sold_at_loss": col("losses"),
        }
    if name == "dim_geography":
        return {
            "total_orders": col("orders"),
            "unique_customers": col("customers"),
            "total_sales": _measure_sum("sales"),
            "total_profit": _measure_sum("profit"),
            "avg_profit_margin": _measure_mean("profit_margin_pct"),
        }
    return {
        "total_orders": col("orders"),
        "total_units_sold": when(col("units_rows") > 0, col("units")),
        "total_revenue": _measure_sum("sales"),
        "total_discounted_revenue": _measure_sum("discounted_sales"),
        "total_profit": _measure_sum("profit"),
        "avg_profit_margin": _measure_mean("profit_margin_pct"),
        "total_discount_given": _measure_sum("discount"),
        "avg_days_to_ship": _measure_mean("days_to_ship", round_to=1),
        "loss_making_orders": col("losses"),
    }
