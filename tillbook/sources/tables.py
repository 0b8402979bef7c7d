"""Parquet tables that support full overwrite, partition overwrite and append.

Overwrites use Spark's dynamic partition overwrite, which writes to a staging folder and swaps the
files in when the job commits. The old rows therefore stay readable while the new ones are
computed, survive a failed job, and can be an input to the job that overwrites them.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.operators.sizes import scanned_bytes, shuffles_rows
from tillbook.schemas import Columns, to_ddl, quoted
from tillbook.sources.files import Location

# An unpartitioned table is stored as this single partition, so its overwrites are staged too.
_WHOLE_TABLE_COLUMN = "table_version"
_WHOLE_TABLE_VALUE = "current"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMPRESSION = "zstd"

# At or above this input size, each task reads enough rows to write reasonably sized files.
IN_PLACE_WRITE_BYTES = 12 << 20


class SchemaError(ValueError):
    """Raised when a DataFrame does not match the table's declared schema."""


class Table:
    """A Parquet table in the folder ``path``.

    If ``columns`` is given, writes with different column names or types are rejected. Otherwise
    the table takes the schema of the data written to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns | None = None,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._declared = columns
        self.columns = columns

    @property
    def location(self) -> str:
        """The folder to read the table from."""
        if self.partition_by:
            return self.path
        return f"{self.path}/{_WHOLE_TABLE_COLUMN}={_WHOLE_TABLE_VALUE}"

    def exists(self) -> bool:
        return Location(self.spark, self.location).exists()

    def partitions(self) -> list[str]:
        """Return the values of the existing partition folders, as strings."""
        prefix = f"{self.partition_by}="
        names = Location(self.spark, self.path).names()
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def read(self) -> DataFrame:
        """Read the current rows. Call again after a write, since the files will have changed."""
        if self.columns is None:
            return self.spark.read.parquet(self.location)
        return self._scan(self.location)

    def read_or_empty(self) -> DataFrame:
        """Read a table with a declared schema, or return an empty DataFrame if never written."""
        return (
            self.read()
            if self.exists()
            else create_small_dataframe(self.spark, [], self.columns)
        )

    def read_partitions(self, partition_values: Iterable[object]) -> DataFrame:
        """Read the given partitions without listing files in the others. Skip missing ones."""
        folders = self._existing_folders(partition_values)
        return (
            self._scan(*folders)
            if folders
            else create_small_dataframe(self.spark, [], self.columns)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        if self.partition_by:
            self.replace_partitions(df, self.partitions())
        else:
            partitioned_df = self._conform(df).withColumn(
                _WHOLE_TABLE_COLUMN, lit(_WHOLE_TABLE_VALUE)
            )
            self._swap_in(partitioned_df, _WHOLE_TABLE_COLUMN, [self.location])

    def clear(self) -> None:
        """Truncate a partitioned table, dropping all partitions. Requires a declared schema."""
        if self.partitions():
            empty_df = create_small_dataframe(self.spark, [], self.columns)
            writer = empty_df.write.option("partitionOverwriteMode", "static")
            writer.parquet(self.path, "overwrite", self.partition_by)

    def replace_partitions(
        self, df: DataFrame, partition_values: Iterable[object] = ()
    ) -> None:
        """Overwrite the partitions in ``df``, and empty any others in ``partition_values``."""
        folders = self._existing_folders(partition_values)
        self._swap_in(self._clustered(self._conform(df)), self.partition_by, folders)

    def rewrite_partitions(
        self, retained_df: DataFrame, df: DataFrame, partition_values: Iterable[object]
    ) -> None:
        """Like ``replace_partitions``, but also write back ``retained_df`` without shuffling it."""
        df = self._conform(retained_df).union(self._clustered(self._conform(df)))
        self._swap_in(df, self.partition_by, self._existing_folders(partition_values))

    def write_partition(self, df: DataFrame, partition_value: object) -> None:
        """Overwrite one partition with ``df``, without a shuffle. Acts as an idempotent append."""
        partition_literal = lit(partition_value).cast(self.columns[self.partition_by])
        df = self._conform(df.withColumn(self.partition_by, partition_literal))
        self._swap_in(df, self.partition_by, [self._folder(partition_value)])

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to a partitioned table. Not idempotent: a rerun duplicates the rows."""
        writer = self._clustered(self._conform(df)).write
        writer.parquet(self.path, "append", self.partition_by, _COMPRESSION)

    def _swap_in(
        self, df: DataFrame, partition_column: str, folders: Sequence[str]
    ) -> None:
        """Run a dynamic partition overwrite, then empty any ``folders`` that got no new files."""
        files_before = {
            folder: Location(self.spark, folder).names() for folder in folders
        }
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite", partition_column, _COMPRESSION)
        for folder, names in files_before.items():
            if Location(self.spark, folder).names() == names:
                df.drop(partition_column).limit(0).write.parquet(folder, "overwrite")

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance to avoid small files. Unlike ``repartition``, this splits skewed partitions.

        A large scan is written by the tasks that read it, at most one file per task and partition,
        since shuffling its rows would take several times the space of the table.
        """
        if scanned_bytes(df) >= IN_PLACE_WRITE_BYTES and not shuffles_rows(df):
            return df
        return df.hint("rebalance", self.partition_by)

    def _conform(self, df: DataFrame) -> DataFrame:
        if self._declared is None:
            self.columns = dict(df.dtypes)
        elif sorted(df.dtypes) != sorted(self._declared.items()):
            missing = sorted(self._declared.items() - set(df.dtypes))
            unexpected = sorted(set(df.dtypes) - self._declared.items())
            raise SchemaError(
                f"Rows for {self.path} lack {missing} and should not have {unexpected}"
            )
        return df.selectExpr(*map(quoted, self.columns))

    def _scan(self, *folders: str) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "basePath", self.location
        )
        return reader.parquet(*folders).selectExpr(*map(quoted, self.columns))

    def _existing_folders(self, partition_values: Iterable[object]) -> list[str]:
        existing = set(map(self._folder, self.partitions()))
        return [
            path for path in map(self._folder, partition_values) if path in existing
        ]

    def _folder(self, partition_value: object) -> str:
        return f"{self.path}/{self.partition_by}={_NULL_PARTITION if partition_value is None else partition_value}"


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a DataFrame from a few rows, such as job metrics, without needing a Python worker."""
    rows = list(rows)
    column_values = {
        name: [row[index] for row in rows] for index, name in enumerate(columns)
    }
    return spark.createDataFrame(pa.table(column_values), to_ddl(columns))
