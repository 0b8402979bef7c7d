"""Base classes for streaming jobs: a query plan, an idempotent batch write and a checkpoint."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.joins import join_null_safe
from tillbook.schemas import Columns
from tillbook.session import run_concurrently
from tillbook.sources.scratch import short_lived, spool
from tillbook.sources.tables import Table
from tillbook.sources.warehouse import Warehouse


class StreamJob(ABC):
    """A streaming job that keeps warehouse tables up to date.

    On restart, Spark replays the last uncommitted batch with the same rows and batch ID, so every
    ``store_batch`` implementation must be idempotent.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def plan(self, source_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``store_batch``."""
        return source_df

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def report(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, source_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, processing available data once or at interval ``every``."""
        writer = (
            self.plan(source_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_and_tidy_up)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        return writer.start(checkpointLocation=self.checkpoint_folder)

    @property
    def checkpoint_folder(self) -> str:
        """The checkpoint path, kept with the job's tables because each depends on the other."""
        return self.warehouse.folder(f"checkpoints.{self.name}")

    def batch_table(self, name: str, columns: Columns) -> Table:
        """Declare a table partitioned by ``batch_id``, so a retry overwrites its own partition."""
        return self.warehouse.table(name, {**columns, "batch_id": "bigint"}, "batch_id")

    def _store_and_tidy_up(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived():
            self.store_batch(batch_df, batch_id)


class SeededJob(StreamJob):
    """A streaming job bootstrapped from a silver snapshot taken before its first change."""

    @abstractmethod
    def seed(self, lines_df: DataFrame) -> None:
        """Initialize the job's tables from silver lines, unless a previous run already did."""


class DeduplicatingJob(StreamJob):
    """A streaming job that deduplicates on ``keys``, however late a duplicate arrives.

    Lateness is unbounded, so no watermark can be set and a state store would grow indefinitely.
    Seen keys are instead stored in a table partitioned by the ``day`` column that ``plan`` adds.
    Duplicates match in every column, including ``day``, so a batch reads only the partitions for
    its own days.
    """

    keys: ClassVar[Columns] = {"update_id": "bigint"}

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        columns = {**self.keys, "batch_id": "bigint", "day": "date"}
        self.seen = warehouse.table(f"state.{self.name}_seen", columns, "day")

    @abstractmethod
    def store_new(self, df: DataFrame, batch_id: int) -> None:
        """Write the deduplicated rows not seen in any earlier batch."""

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        days = batch_df.agg(collect_set("day")).first()[0]
        seen_df = self.seen.read_partitions(days).filter(col("batch_id") < batch_id)
        keys = list(self.keys)
        deduped_df = batch_df.dropDuplicates(keys)
        new_df = spool(
            join_null_safe(deduped_df, seen_df.select(keys), keys, "left_anti")
        )
        new_keys_df = new_df.select(
            *keys, lit(batch_id).cast("bigint").alias("batch_id"), "day"
        )
        writes = [
            lambda: self.store_new(new_df.drop("day"), batch_id),
            lambda: self.seen.append(new_keys_df),
        ]
        run_concurrently(self.warehouse.spark, writes)
