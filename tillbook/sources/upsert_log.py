"""A keyed merge-on-read table where each batch writes only its changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillbook.operators.joins import Lookup, join_lookups
from tillbook.sources.files import StateFile
from tillbook.sources.tables import Table
from tillbook.sources.warehouse import Warehouse

BATCHES_BETWEEN_COMPACTIONS = 16


class UpsertLog:
    """An upsert log where the current row for each key is the one with the highest ``batch_no``.

    The table is partitioned by ``slot``. Slot 0 holds the snapshot from the last compaction, and
    each later batch writes to the next slot. Slots are reused after compaction, which bounds the
    number of partitions. The layout is independent of the table's initial size.
    """

    def __init__(self, warehouse: Warehouse, name: str, keys: Sequence[str]):
        self.name, self.keys = name, list(keys)
        self._warehouse = warehouse
        self._state = StateFile(warehouse.spark, warehouse.folder(f"state.{name}"))

    def reset(self) -> None:
        """Delete all rows and clear the batch history."""
        if self._state.read():
            self._state.update(batches=[])
            self._table().clear()

    def read(
        self, through: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key as of batch ``through``, filtered to ``keys`` if given."""
        batches = enumerate(self._batches())
        slots = [
            slot for slot, batch_no in batches if through is None or batch_no <= through
        ]
        df = self._table().read_partitions(slots)
        if keys is not None:
            df = join_lookups(
                df, Lookup(keys, keys.columns, "left_semi", match_nulls=True)
            )
        if len(slots) > 1:
            df = df.withColumn("place", expr(self._place())).filter("place = 1")
        return df.drop("slot", "batch_no", "place")

    def write(self, rows: DataFrame, batch_no: int) -> DataFrame:
        """Write and return a batch's changed ``rows``. A retry overwrites the same partition."""
        prior_batches = [n for n in self._batches() if n < batch_no]
        rows = rows.withColumn("batch_no", lit(batch_no).cast("bigint"))
        table = self._table(dict(rows.dtypes))
        table.write_partition(rows, len(prior_batches))
        self._state.update(
            columns=dict(rows.dtypes), batches=[*prior_batches, batch_no]
        )
        return table.read_partitions([len(prior_batches)]).drop("slot", "batch_no")

    def compact_if_due(self) -> None:
        """Compact the log if it exceeds the batch limit. Earlier versions can no longer be read."""
        if len(batches := self._batches()) > BATCHES_BETWEEN_COMPACTIONS:
            snapshot_df = self.read().withColumn(
                "batch_no", lit(batches[-1]).cast("bigint")
            )
            self._table().write_partition(snapshot_df, 0)
            self._state.update(batches=batches[-1:])

    def publish(self, columns: Sequence[str], condition: str) -> None:
        """Register a view over the log that selects the current rows matching ``condition``."""
        table = self._table()
        log_name = f"{self.name}_log"
        self._warehouse.attach(log_name, table.location, table.columns, "slot")
        ranked = f"SELECT *, {self._place()} AS place FROM {self._warehouse.catalog_name(log_name)}"
        query = f"SELECT {', '.join(columns)} FROM ({ranked}) WHERE place = 1 AND {condition}"
        self._warehouse.publish_view(self.name, query)

    def _place(self) -> str:
        return f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY batch_no DESC)"

    def _batches(self) -> list[int]:
        return self._state.read().get("batches", [])

    def _table(self, columns: dict[str, str] | None = None) -> Table:
        columns = {**(columns or self._state.read()["columns"]), "slot": "int"}
        return Table(
            self._warehouse.spark, self._warehouse.folder(self.name), columns, "slot"
        )
