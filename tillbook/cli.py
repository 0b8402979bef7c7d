"""Run order warehouse jobs.

The exit status is 0 on success, and 1 if a quality gate rejected the data or a data test failed.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import queries as analytics_queries
from tillbook.operators import queries as model_queries
from tillbook.operators import rule_queries
from tillbook.operators.cleaning import PROFILES
from tillbook.plans import bronze, gold, refresh, reports, silver, star
from tillbook.plans import queries as plan_queries
from tillbook.plans.erasure import erase_inactive_customers
from tillbook.plans.incremental import IncrementalGold, refresh_incremental_gold
from tillbook.plans.releases import Releases
from tillbook.predictive import queries as predictive_queries
from tillbook.quality import queries as quality_queries
from tillbook.quality.gates import MINIMUM_ROWS, GateError
from tillbook.schemas import BRONZE, CHANGES
from tillbook.session import build_session
from tillbook.sources import queries as source_queries
from tillbook.sources.extracts import read_extract
from tillbook.sources.warehouse import SILVER_TABLE, Warehouse
from tillbook.streaming import queries as streaming_queries
from tillbook.streaming.alerts import MarginAlerts, UnshippedLines
from tillbook.streaming.feed import read_feed
from tillbook.streaming.ingest import ExportsToGold, LineCleaner, SilverUpsert
from tillbook.streaming.job import SeededJob
from tillbook.streaming.totals import CustomerTotals, HourlyRevenue, QualityMonitor

Arguments = argparse.Namespace

SUCCESS, DATA_AT_FAULT = 0, 1

STREAMING_JOBS = {
    job.name: job
    for job in (
        LineCleaner,
        SilverUpsert,
        HourlyRevenue,
        CustomerTotals,
        QualityMonitor,
        MarginAlerts,
        UnshippedLines,
    )
}

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        plan_queries,
        source_queries,
        model_queries,
        rule_queries,
        quality_queries,
        analytics_queries,
        predictive_queries,
        streaming_queries,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_ARGUMENTS = {
    "exports": {"help": "folder of CSV exports"},
    "restated": {"help": "Parquet export of whole order months"},
    "changes": {"help": "folder of Parquet files of the change feed"},
    "before": {
        "type": date.fromisoformat,
        "help": "erase buyers without an order since this day",
    },
    "job": {"choices": STREAMING_JOBS},
    "report": {"choices": [*reports.REPORTS, *reports.PREDICTIONS]},
    "name": {"choices": QUERIES, "metavar": "name", "help": "see the list command"},
    "data": {"help": "folder of Parquet extracts"},
    "--warehouse": {"required": True, "help": "root folder of the tables"},
    "--prefix": {"default": "", "help": "put before the namespaces in the catalog"},
    "--minimum-rows": {
        "type": int,
        "default": MINIMUM_ROWS,
        "help": "a load must have more rows",
    },
    "--from-view": {
        "action": "store_true",
        "help": "read silver as an ungated view over bronze",
    },
    "--extra-columns": {
        "action": "store_true",
        "help": "keep the columns that some exports add",
    },
    "--multiline": {
        "action": "store_true",
        "help": "quoted values may hold line breaks",
    },
    "--no-gold": {"action": "store_true", "help": "stop at silver"},
    "--run-id": {"help": "give the id of a stopped run to resume it"},
    "--retry-wait": {
        "type": float,
        "default": refresh.RETRY_WAIT_SECONDS,
        "help": "in seconds",
    },
    "--profile": {
        "choices": PROFILES,
        "default": "frame",
        "help": "the cleaning rules",
    },
    "--source": {"help": "Parquet order lines to load instead of bronze"},
    "--quarantine": {
        "action": "store_true",
        "help": "set faulty lines aside and load the rest",
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--cutoff": {
        "type": date.fromisoformat,
        "help": "predict from this day on instead of today",
    },
    "--output": {
        "help": "new folder for the whole result; without it some rows are shown"
    },
}

_MAX_DISPLAY_ROWS = 50

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return args.command(args) or SUCCESS
    except GateError as error:
        log.error("%s", error)
        return DATA_AT_FAULT


def _refresh(args: Arguments) -> int:
    """Run the daily pipeline: CSV exports to bronze, validated silver, gold and data tests."""
    warehouse = _warehouse(args)
    result = refresh.run_refresh(
        warehouse,
        args.exports,
        args.run_id,
        retry_wait=args.retry_wait,
        minimum_rows=args.minimum_rows,
    )
    result.report().show(_MAX_DISPLAY_ROWS, truncate=False)
    return (
        SUCCESS
        if result.finished and gold.all_tests_passed(warehouse)
        else DATA_AT_FAULT
    )


def _bronze(args: Arguments) -> None:
    """Overwrite bronze with the CSV exports that pass the raw quality gate."""
    result = bronze.load_bronze(
        _warehouse(args),
        args.exports,
        args.minimum_rows,
        extra_columns=args.extra_columns,
        multiline=args.multiline,
    )
    result.rejected_files.show(_MAX_DISPLAY_ROWS, truncate=False)


def _silver(args: Arguments) -> None:
    """Clean bronze and overwrite silver if the cleaned data passes its quality gate."""
    warehouse = _warehouse(args)
    source = args.source
    lines = (
        warehouse.spark.read.parquet(source)
        if source
        else bronze.read_bronze_lines(warehouse)
    )
    if args.quarantine:
        silver.load_with_quarantine(warehouse, lines, args.profile)
    else:
        silver.load_silver(warehouse, lines, args.profile, args.minimum_rows)
    refresh_incremental_gold(warehouse)


def _gold(args: Arguments) -> None:
    """Rebuild the three dimension tables and two fact tables."""
    warehouse = _warehouse(args)
    gold.build_gold(warehouse, _load_silver_lines(warehouse, args))
    gold.gold_summary(warehouse).show(truncate=False)


def _test(args: Arguments) -> int:
    """Run the 15 data tests on the stored tables."""
    warehouse = _warehouse(args)
    lines = _load_silver_lines(warehouse, args)
    gold.run_data_tests(warehouse, bronze.read_bronze_lines(warehouse), lines).show(
        truncate=False
    )
    return SUCCESS if gold.all_tests_passed(warehouse) else DATA_AT_FAULT


def _star(args: Arguments) -> None:
    """Rebuild the star schema: keyed dimensions and a fact table without join fan-out."""
    warehouse = _warehouse(args)
    star.build_star(warehouse, _load_silver_lines(warehouse, args))


def _release(args: Arguments) -> None:
    """Build the five gold tables as a new release and publish it once complete."""
    warehouse = _warehouse(args)
    log.info(
        "Published release %d",
        Releases(warehouse).publish(_load_silver_lines(warehouse, args)),
    )


def _rollback(args: Arguments) -> None:
    """Roll back to the previous release."""
    log.info("Back at release %d", Releases(_warehouse(args)).roll_back())


def _erase(args: Arguments) -> None:
    """Erase the personal data of long-inactive customers from bronze, silver and gold."""
    log.info(
        "Erased %d buyers", erase_inactive_customers(_warehouse(args), args.before)
    )


def _backfill(args: Arguments) -> None:
    """Overwrite the re-exported months in silver."""
    warehouse = _open_warehouse_with_silver(args)
    silver.backfill_months(
        warehouse, read_extract(warehouse.spark, args.restated, BRONZE)
    )
    refresh_incremental_gold(warehouse)


def _merge(args: Arguments) -> None:
    """Merge a batch of changes into silver and update the incremental gold tables."""
    warehouse = _open_warehouse_with_silver(args)
    IncrementalGold(warehouse).merge(
        read_extract(warehouse.spark, args.changes, CHANGES)
    )


def _watch(args: Arguments) -> None:
    """Ingest each new CSV export once into bronze, silver and gold, applying both quality gates."""
    job = ExportsToGold(
        _warehouse(args), args.exports, args.minimum_rows, not args.no_gold
    )
    job.start(job.source, args.every).awaitTermination()


def _stream(args: Arguments) -> None:
    """Run a streaming job on the change feed."""
    warehouse = _warehouse(args)
    job = STREAMING_JOBS[args.job](warehouse)
    if isinstance(job, SeededJob):
        job.seed(_load_silver_lines(warehouse, args))
    job.start(read_feed(warehouse.spark, args.changes), args.every).awaitTermination()


def _report(args: Arguments) -> None:
    """Compute a report or prediction from silver and write it to a table in the reports layer."""
    warehouse = _warehouse(args)
    lines = _load_silver_lines(warehouse, args)
    cutoff = args.cutoff or date.today()
    reports.store_report(warehouse, args.report, lines, cutoff).show(_MAX_DISPLAY_ROWS)


def _query(args: Arguments) -> None:
    """Run a named query on a folder of Parquet extracts."""
    result = QUERIES[args.name](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS)


def _list(_args: Arguments) -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name:28}{query.__doc__}")


def _warehouse(args: Arguments) -> Warehouse:
    return Warehouse(build_session(), args.warehouse, args.prefix)


def _load_silver_lines(warehouse: Warehouse, args: Arguments) -> DataFrame:
    if not args.from_view:
        return warehouse.read(SILVER_TABLE)
    gold.publish_views(warehouse)
    return gold.materialize_cleaned_lines(warehouse)


def _open_warehouse_with_silver(args: Arguments) -> Warehouse:
    """Open the warehouse; with ``--from-view``, initialize a missing silver table from the view."""
    warehouse = _warehouse(args)
    if not warehouse.table(SILVER_TABLE).exists():
        silver.store_silver(warehouse, _load_silver_lines(warehouse, args))
    return warehouse


def _build_parser() -> argparse.ArgumentParser:
    load_options = ("--warehouse", "--prefix", "--minimum-rows")
    silver_input_options = ("--warehouse", "--prefix", "--from-view")
    commands = {
        "refresh": (_refresh, "exports", *load_options, "--run-id", "--retry-wait"),
        "bronze": (_bronze, "exports", *load_options, "--extra-columns", "--multiline"),
        "silver": (_silver, *load_options, "--profile", "--source", "--quarantine"),
        "gold": (_gold, *silver_input_options),
        "test": (_test, *silver_input_options),
        "star": (_star, *silver_input_options),
        "release": (_release, *silver_input_options),
        "rollback": (_rollback, "--warehouse", "--prefix"),
        "erase": (_erase, "before", "--warehouse", "--prefix"),
        "backfill": (_backfill, "restated", *silver_input_options),
        "merge": (_merge, "changes", *silver_input_options),
        "watch": (_watch, "exports", *load_options, "--every", "--no-gold"),
        "stream": (_stream, "job", "changes", *silver_input_options, "--every"),
        "report": (_report, "report", *silver_input_options, "--cutoff"),
        "query": (_query, "name", "data", "--output"),
        "list": (_list,),
    }
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *arguments) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
