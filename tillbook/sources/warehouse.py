"""Warehouse storage and catalog access, with one folder and one namespace per layer."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import BRONZE, SILVER, Columns, to_ddl, quoted
from tillbook.session import apply_tuning_defaults
from tillbook.sources import scratch
from tillbook.sources.files import Location
from tillbook.sources.tables import Table

BRONZE_TABLE = "bronze.staging_raw_data"
INGESTED_TABLE = "bronze.ingested_lines"
STAGING_VIEW = "bronze.stg_orders"
SILVER_TABLE = "silver.order_lines"
SILVER_VIEW = "silver.orders_cleaned"

MONTH = "order_year_month"

_DECLARED = {
    BRONZE_TABLE: (BRONZE, None),
    INGESTED_TABLE: ({"file_id": "string", **BRONZE, "batch_id": "bigint"}, "batch_id"),
    SILVER_TABLE: (SILVER, MONTH),
}


class Warehouse:
    """The tables under ``root``, named ``layer.table`` and stored in ``root/layer/table``.

    Storage is the source of truth and the catalog only references it, so a new session needs only
    ``root``. ``prefix`` is prepended to namespaces so that several warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = apply_tuning_defaults(spark)
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._tables: dict[str, Table] = {}
        for name, (columns, partition_by) in _DECLARED.items():
            self.table(name, columns, partition_by)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in a temp folder that lasts for the application's lifetime."""
        return cls(
            spark,
            scratch.create_temp_folder(spark),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def table(
        self, name: str, columns: Columns | None = None, partition_by: str | None = None
    ) -> Table:
        """Return the table ``name``. The first call sets its schema and partitioning, if any."""
        if name not in self._tables:
            self._tables[name] = Table(
                self.spark, self.folder(name), columns, partition_by
            )
        return self._tables[name]

    def redeclare(self, name: str, columns: Columns) -> None:
        """Replace the declared schema of the table ``name`` for subsequent reads and writes."""
        self.table(name, columns, self._tables.pop(name).partition_by)

    def folder(self, name: str) -> str:
        """Return the storage path of the layer or table ``name``."""
        return f"{self.root}/{name.replace('.', '/', 1)}"

    def read(self, name: str) -> DataFrame:
        """Read the table ``name`` from storage, whether or not it is registered in the catalog."""
        return self.table(name).read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name``, register it in the catalog and return the stored rows."""
        self.table(name).replace(df)
        return self.publish_table(name)

    def publish_table(self, name: str) -> DataFrame:
        """Sync the catalog with the stored table ``name`` and return its rows."""
        table = self.table(name)
        stored_df = table.read()
        self.attach(name, table.location, dict(stored_df.dtypes), table.partition_by)
        return stored_df

    def attach(
        self,
        name: str,
        location: str,
        columns: Columns,
        partition_by: str | None = None,
    ) -> None:
        """Register the Parquet data at ``location`` as the external table ``name``, without a copy.

        An existing external table is reused, or recreated if its schema differs; its files are not
        modified. Any other object with that name is not owned by this warehouse, and Spark refuses
        to replace it.
        """
        table = self._in_namespace(name)
        location_sql = self._location_literal(location)
        existing_columns = self._external_columns(table)
        if existing_columns == columns:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location_sql}")
        else:
            if existing_columns:
                self.spark.sql(f"DROP TABLE {table}")
            partition_clause = (
                f"PARTITIONED BY ({quoted(partition_by)})" if partition_by else ""
            )
            self.spark.sql(
                f"CREATE TABLE {table} ({to_ddl(columns)}) USING parquet {partition_clause} LOCATION {location_sql}"
            )
        if partition_by:
            self.spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace the view ``name``, which evaluates ``query`` on every read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._in_namespace(name)} AS {query}")

    def published(self, name: str) -> DataFrame:
        """Read the table or view ``name`` through the catalog."""
        return self.spark.table(self.catalog_name(name))

    def catalog_name(self, name: str) -> str:
        """Return the quoted, namespace-qualified SQL identifier for ``name``."""
        layer, table = name.split(".", 1)
        return f"{quoted(self.prefix + layer)}.{quoted(table)}"

    def _external_columns(self, table: str) -> Columns | None:
        catalog = self.spark.catalog
        if (
            catalog.tableExists(table)
            and catalog.getTable(table).tableType == "EXTERNAL"
        ):
            return dict(self.spark.table(table).dtypes)
        return None

    def _in_namespace(self, name: str) -> str:
        """Create the layer's namespace if needed and return ``catalog_name(name)``."""
        layer = name.split(".", 1)[0]
        namespace = quoted(self.prefix + layer)
        location_sql = self._location_literal(self.folder(layer))
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {location_sql}"
        )
        return self.catalog_name(name)

    def _location_literal(self, path: str) -> str:
        """Return the absolute path as a SQL literal; LOCATION resolves relative ones differently."""
        absolute_path = Location(self.spark, path).absolute()
        return "'" + absolute_path.replace("\\", "\\\\").replace("'", "\\'") + "'"
