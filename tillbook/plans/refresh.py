"""Daily refresh pipeline: CSV exports to bronze, validated silver, gold and the test report.

Steps are idempotent: each reads only persisted data and overwrites its own tables. Attempts are
recorded in a journal in the warehouse, so rerunning with the same run id resumes the run.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from tillbook.functions.money import exact_sum
from tillbook.operators.rows import union_all
from tillbook.plans import gold
from tillbook.plans.bronze import load_bronze
from tillbook.plans.incremental import refresh_incremental_gold
from tillbook.plans.ledger import close_ledger
from tillbook.plans.silver import load_silver
from tillbook.quality.data_tests import DATA_TESTS, DataTest
from tillbook.quality.gates import MINIMUM_ROWS, GateError
from tillbook.sources.files import Location
from tillbook.sources.tables import create_small_dataframe
from tillbook.sources.warehouse import BRONZE_TABLE, SILVER_TABLE, Warehouse

MAX_RETRIES = 1
RETRY_WAIT_SECONDS = 5 * 60

# Steps in execution order, mapped to the tables or tests listed for them in the report.
STEP_ITEMS = {
    "bronze": ["stg_orders"],
    "silver": ["orders_cleaned"],
    "gold": list(gold.PROFIT_COLUMNS),
    "test": [".".join(test) for test in DATA_TESTS],
}

REPORT_COLUMNS = {
    "step": "string",
    "item": "string",
    "status": "string",
    "row_count": "bigint",
    "total_profit": "double",
}
SUMMARY_COLUMNS = {
    "step": "string",
    "status": "string",
    "attempts": "bigint",
    "row_count": "bigint",
}

log = logging.getLogger(__name__)


class RunJournal:
    """Event log for a single run, stored as one file per event: ``<step>.<attempt>.<event>``.

    Recording is atomic because an event is determined only by the existence of its file.
    """

    def __init__(self, warehouse: Warehouse, run_id: str):
        self._spark = warehouse.spark
        self._folder = warehouse.folder(f"runs.{run_id}")

    def record(self, step: str, attempt: int, event: str, detail: str = "") -> None:
        Location(self._spark, f"{self._folder}/{step}.{attempt}.{event}").write_text(
            detail
        )

    def attempts(self, step: str) -> int:
        return self._count(step, "started")

    def finished(self, step: str) -> bool:
        return self._count(step, "finished") > 0

    def _count(self, step: str, event: str) -> int:
        filenames = Location(self._spark, self._folder).names()
        return sum(
            name.startswith(f"{step}.") and name.endswith(f".{event}")
            for name in filenames
        )


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh run. Each step's status is ``ok``, ``failed`` or ``skipped``."""

    warehouse: Warehouse
    journal: RunJournal
    statuses: dict[str, str]

    @property
    def finished(self) -> bool:
        """Whether all steps completed, regardless of data test failures."""
        return all(status == "ok" for status in self.statuses.values())

    def report(self) -> DataFrame:
        """Return metrics per stored table and per test. For tests, ``row_count`` counts failures."""
        metrics = self._figures()
        rows = []
        for step, items in STEP_ITEMS.items():
            for item in items:
                row_count, profit = metrics.get(item, (None, None))
                status = (
                    "failed" if step == "test" and row_count else self.statuses[step]
                )
                rows.append((step, item, status, row_count, profit))
        return create_small_dataframe(self.warehouse.spark, rows, REPORT_COLUMNS)

    def summary(self) -> DataFrame:
        """Return one row per step with its status, attempt count and total reported row count."""
        metrics = self._figures()
        rows = []
        for step, status in self.statuses.items():
            count = (
                sum(metrics[item][0] for item in STEP_ITEMS[step])
                if status == "ok"
                else None
            )
            rows.append((step, status, self.journal.attempts(step), count))
        return create_small_dataframe(self.warehouse.spark, rows, SUMMARY_COLUMNS)

    def _figures(self) -> dict[str, tuple[int, float | None]]:
        """Collect the row count and total profit for each item of the completed steps."""
        metric_dfs = [
            self._measure(step)
            for step, status in self.statuses.items()
            if status == "ok"
        ]
        rows = union_all(metric_dfs).collect() if metric_dfs else []
        return {
            row.item: (row.row_count, row.asDict().get("total_profit")) for row in rows
        }

    def _measure(self, step: str) -> DataFrame:
        if step == "gold":
            return gold.gold_summary(self.warehouse).withColumnRenamed(
                "table_name", "item"
            )
        if step == "test":
            return self.warehouse.read(gold.TEST_REPORT_TABLE).select(
                concat_ws(".", *DataTest._fields).alias("item"),
                col("failures").alias("row_count"),
            )
        base_exprs = (
            lit(STEP_ITEMS[step][0]).alias("item"),
            F.count("*").alias("row_count"),
        )
        if step == "bronze":
            return self.warehouse.read(BRONZE_TABLE).agg(*base_exprs)
        profit = exact_sum("profit").alias("total_profit")
        return self.warehouse.read(SILVER_TABLE).agg(*base_exprs, profit)


def run_refresh(
    warehouse: Warehouse,
    export_folder: str,
    run_id: str | None = None,
    *,
    retries: int = MAX_RETRIES,
    retry_wait: float = RETRY_WAIT_SECONDS,
    minimum_rows: int = MINIMUM_ROWS,
    last_step: str = "test",
) -> RefreshResult:
    """Run the pipeline through ``last_step``, skipping steps already completed under ``run_id``.

    A failed step is retried after ``retry_wait`` seconds. If a quality gate rejects the final
    attempt, that table and all downstream tables are left unchanged; any other error on the final
    attempt is raised. Data test failures are reported but do not fail their step. Skipped lines
    and the file ledger are written regardless, and incremental gold is rebuilt if the warehouse
    maintains it.
    """

    def read_bronze() -> DataFrame:
        return warehouse.read(BRONZE_TABLE)

    def read_silver() -> DataFrame:
        return warehouse.read(SILVER_TABLE)

    def run_silver_step() -> None:
        load_silver(warehouse, read_bronze(), "sql", minimum_rows)
        close_ledger(warehouse)

    def run_gold_step() -> None:
        gold.build_gold(warehouse, read_silver())
        refresh_incremental_gold(warehouse)

    actions = {
        "bronze": lambda: load_bronze(
            warehouse, export_folder, minimum_rows, with_ledger=True
        ),
        "silver": run_silver_step,
        "gold": run_gold_step,
        "test": lambda: gold.run_data_tests(warehouse, read_bronze(), read_silver()),
    }
    run_id = run_id or uuid.uuid4().hex
    log.info("Refreshing %s as run %s", warehouse.root, run_id)
    journal = RunJournal(warehouse, run_id)
    statuses = dict.fromkeys(actions, "skipped")
    for step, action in actions.items():
        succeeded = journal.finished(step) or _run_step(
            journal, step, action, retries, retry_wait
        )
        statuses[step] = "ok" if succeeded else "failed"
        if not succeeded or step == last_step:
            break
    return RefreshResult(warehouse, journal, statuses)


def _run_step(
    journal: RunJournal,
    step: str,
    action: Callable[[], object],
    retries: int,
    retry_wait: float,
) -> bool:
    """Run ``step`` with its remaining attempts and return whether it succeeded."""
    max_attempts = 1 + retries
    for attempt in range(journal.attempts(step) + 1, max_attempts + 1):
        journal.record(step, attempt, "started")
        try:
            action()
        except Exception as error:
            log.error("Attempt %d of the %s step failed: %s", attempt, step, error)
            journal.record(step, attempt, "failed", str(error))
            if attempt < max_attempts:
                sleep(retry_wait)
            elif not isinstance(error, GateError):
                raise
        else:
            journal.record(step, attempt, "finished")
            return True
    log.error("The %s step has used up its attempts; a new run id starts afresh", step)
    return False
