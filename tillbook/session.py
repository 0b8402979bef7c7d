"""SparkSession setup, configuration and concurrency helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings affect performance only.
TUNING_DEFAULTS = {
    # HotSpot does not JIT-compile larger methods, and cleaning all 21 columns generates one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed joins even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing costs far more than opening a file. The default packs the largest exports in one task.
    "spark.sql.files.openCostInBytes": "256k",
    # Let a task write a year or so of monthly partitions without sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "20",
    # A few years of monthly partitions are listed faster on the driver and need no file statistics.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "96",
    "spark.sql.hive.gatherFastStats": "false",
    # Above the threshold, listing runs as a job, which by default starts one task per export.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

CONCURRENT_JOBS = 4

T = TypeVar("T")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The cluster configures the master, memory and checkpoint folder."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        # Each hash table and sorter in a task allocates an initial page, up to 64 MB by default.
        "spark.buffer.pageSize": "4m",
        # Every AQE plan update is rendered as text for the listeners.
        "spark.sql.ui.explainMode": "simple",
        # Steps and micro-batches repeat their plans. These two let them share the compiled code.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    builder = SparkSession.builder.appName("tillbook").config(
        map={**defaults, **(settings or {})}
    )
    return apply_tuning_defaults(builder.getOrCreate())


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply the ``TUNING_DEFAULTS`` that are not already set on the session."""
    for key, value in TUNING_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent actions concurrently, so one job's stragglers overlap with other work."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(job)) for job in jobs
        ]
    return [future.result() for future in futures]
