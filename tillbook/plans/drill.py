"""Recovery drills that inject a crash partway through a job and report what readers see afterwards."""

import uuid
from contextlib import suppress

from pyspark.sql import DataFrame

from tillbook.plans.refresh import RefreshResult, run_refresh
from tillbook.plans.releases import Releases
from tillbook.quality.gates import MINIMUM_ROWS
from tillbook.sources.tables import create_small_dataframe
from tillbook.sources.warehouse import Warehouse


class _SimulatedCrash(BaseException):
    """A simulated process crash that bypasses retries and is not recorded in the journal."""


class _CrashBeforeFacts(Warehouse):
    def store(self, name: str, df: DataFrame) -> DataFrame:
        if name == "gold.fact_sales":
            raise _SimulatedCrash
        return super().store(name, df)


class _ReleaseCrashBeforeFacts(Releases):
    def store(self, name: str, df: DataFrame, release_no: int) -> DataFrame:
        if name == "fact_sales":
            raise _SimulatedCrash
        return super().store(name, df, release_no)


def simulate_restart(
    warehouse: Warehouse, export_folder: str, minimum_rows: int = MINIMUM_ROWS
) -> RefreshResult:
    """Crash a refresh between the dimension and fact builds, then restart it.

    The two attempts share only persisted state.
    """
    run_id = f"drill-{uuid.uuid4().hex}"
    crashing_warehouse = _CrashBeforeFacts(
        warehouse.spark, warehouse.root, warehouse.prefix
    )
    with suppress(_SimulatedCrash):
        run_refresh(
            crashing_warehouse,
            export_folder,
            run_id,
            retry_wait=0,
            minimum_rows=minimum_rows,
        )
    return run_refresh(
        warehouse, export_folder, run_id, retry_wait=0, minimum_rows=minimum_rows
    )


def simulate_rollback(
    warehouse: Warehouse, first_df: DataFrame, second_df: DataFrame
) -> DataFrame:
    """Publish gold from two sets of order lines, crashing the second build once, then roll back.

    Return a summary of the five tables as readers see them after each of the four steps.
    """
    release_manager = Releases(warehouse)
    steps = {
        "published": lambda: release_manager.publish(first_df),
        "interrupted": lambda: _ReleaseCrashBeforeFacts(warehouse).publish(second_df),
        "replaced": lambda: release_manager.publish(second_df),
        "rolled_back": release_manager.roll_back,
    }
    rows = []
    for step, action in steps.items():
        with suppress(_SimulatedCrash):
            action()
        summary_df = release_manager.summary()
        rows += [(step, *table_summary) for table_summary in summary_df.collect()]
    return create_small_dataframe(
        warehouse.spark, rows, {"moment": "string", **dict(summary_df.dtypes)}
    )
