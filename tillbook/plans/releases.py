"""Versioned gold releases with atomic publishing and instant rollback."""

from pyspark.sql import DataFrame

from tillbook.plans import gold
from tillbook.sources.tables import Table, create_small_dataframe
from tillbook.sources.warehouse import Warehouse

HISTORY_TABLE = "releases.history"

_HISTORY_COLUMNS = {
    "step_no": "bigint",
    "release_no": "bigint",
    "earlier": "array<bigint>",
}


class Releases:
    """Manage releases, stored as one partition in each of the five ``releases`` layer tables.

    Readers query the ``published.<table>`` views, which resolve to the release in the latest
    history entry. A single entry switches all five views, and published releases are immutable.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._history = warehouse.table(HISTORY_TABLE, _HISTORY_COLUMNS, "step_no")

    def publish(self, lines: DataFrame) -> int:
        """Build a release from silver ``lines``, activate it once complete and return its number."""
        history = self._steps()
        release_no = 1 + max((entry.release_no for entry in history), default=0)
        gold.build_models(lines, lambda name, df: self.store(name, df, release_no))
        prior_releases = (
            [*history[-1].earlier, history[-1].release_no] if history else []
        )
        self._switch(len(history), release_no, prior_releases)
        return release_no

    def roll_back(self) -> int:
        """Roll back to the release that the current one replaced and return its number."""
        history = self._steps()
        if not history or not history[-1].earlier:
            raise ValueError("There is no earlier release")
        *prior_releases, release_no = history[-1].earlier
        self._switch(len(history), release_no, prior_releases)
        return release_no

    def store(self, name: str, df: DataFrame, release_no: int) -> DataFrame:
        """Write a table's release partition, overwriting any output left by a failed build."""
        schema = {**dict(df.dtypes), "release_no": "bigint"}
        table = Table(df.sparkSession, self._folder(name), schema, "release_no")
        table.write_partition(df, release_no)
        return table.read_partitions([release_no]).drop("release_no")

    def attach(self) -> None:
        """Register the tables and views in the catalog. A new session needs no other setup."""
        warehouse = self.warehouse
        warehouse.publish_table(HISTORY_TABLE)
        release_sql = f"SELECT max_by(release_no, step_no) FROM {warehouse.catalog_name(HISTORY_TABLE)}"
        warehouse.publish_view(
            "published.release", f"SELECT ({release_sql}) AS release_no"
        )
        for name in gold.PROFIT_COLUMNS:
            table_name = f"releases.{name}"
            folder = self._folder(name)
            schema = dict(warehouse.spark.read.parquet(f"{folder}/release_no=1").dtypes)
            warehouse.attach(
                table_name, folder, schema | {"release_no": "bigint"}, "release_no"
            )
            select_sql = (
                f"SELECT {', '.join(schema)} FROM {warehouse.catalog_name(table_name)}"
            )
            warehouse.publish_view(
                f"published.{name}", f"{select_sql} WHERE release_no = ({release_sql})"
            )

    def summary(self) -> DataFrame:
        """Return the release number, row count and total profit of each published table."""
        read_published = self.warehouse.published
        tables = {
            name: read_published(f"published.{name}") for name in gold.PROFIT_COLUMNS
        }
        release_no = read_published("published.release").scalar().alias("release_no")
        return gold.summarize_tables(tables).select(
            "table_name", release_no, "row_count", "total_profit"
        )

    def _steps(self) -> list:
        return sorted(self._history.read_or_empty().collect())

    def _switch(self, step_no: int, release_no: int, prior_releases: list[int]) -> None:
        entry_df = create_small_dataframe(
            self.warehouse.spark,
            [(step_no, release_no, prior_releases)],
            _HISTORY_COLUMNS,
        )
        self._history.write_partition(entry_df, step_no)
        self.attach()

    def _folder(self, name: str) -> str:
        return self.warehouse.folder(f"releases.{name}")
