"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("folders_of_block")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, defaulting to a temporary one in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = TemporaryFolder(spark, tempfile.gettempdir()).path
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def create_temp_folder(spark: SparkSession) -> str:
    """Create a folder, deleted when the application or enclosing ``short_lived`` block exits."""
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def short_lived() -> Iterator[None]:
    """Delete the block's temporary folders on exit, so streaming jobs do not accumulate them."""
    folders = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and truncate their lineage, for reuse or to pin nondeterministic IDs."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Like ``materialize``, but as Parquet: costlier to write, but with accurate size stats."""
    folder = create_temp_folder(rows.sparkSession)
    rows.write.parquet(folder, "append", compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` and unpersist them on exit. Lost partitions are recomputed."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
