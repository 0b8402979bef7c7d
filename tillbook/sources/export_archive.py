"""CSV exports archived in a table as ``file_id``, ``line_no`` and ``line_bytes``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, decode, expr, lit

from tillbook.operators.joins import Lookup, join_lookups
from tillbook.session import configured, get_shuffle_partitions
from tillbook.sources.csv_exports import ENCODING

# About 128 MB of text.
LINES_PER_SHARD = 500_000


def decode_archived_lines(archive: DataFrame) -> DataFrame:
    """Decode archived lines into the columns of both ``read_lines`` and ``number_lines``."""
    return archive.select(
        "file_id",
        "line_no",
        lit(0).alias("block"),
        col("line_no").alias("position"),
        decode("line_bytes", ENCODING).alias("line"),
        *(lit(None).cast("bigint").alias(name) for name in ("bytes", "file_bytes")),
    )


def restore_exports(
    archive: DataFrame, folder: str, lines_per_shard: int = LINES_PER_SHARD
) -> None:
    """Write the archived exports to ``folder`` as Latin-1 CSV files, each under ``file_id=<id>``.

    An export that fits in one shard is restored byte for byte as one file. A larger one is split
    into shards that each begin with the header, so no single task writes all of it. Each export's
    folder is moved into place when the job commits, so it never appears partially written.
    """
    num_partitions = get_shuffle_partitions(archive.sparkSession)
    partition_id = expr(
        f"int(pmod(hash(file_id) + line_no div {lines_per_shard}, {num_partitions}))"
    )
    lines = archive.withColumn("task", partition_id)

    shards = lines.groupBy("file_id", "task").agg(F.min("line_no").alias("starts_at"))
    headerless_shards = shards.withColumn(
        "line_no", F.min("starts_at").over(Window.partitionBy("file_id"))
    ).filter("starts_at > line_no")
    header_lookup = Lookup(
        headerless_shards.drop("starts_at"), ["file_id", "line_no"], "inner"
    )

    sorted_lines = (
        lines.unionByName(join_lookups(archive, header_lookup))
        .repartitionById(num_partitions, "task")
        .sortWithinPartitions("file_id", "line_no")
        .select("file_id", col("line_bytes").cast("string"))
    )
    writer = sorted_lines.write.partitionBy("file_id").option(
        "partitionOverwriteMode", "dynamic"
    )
    # Concurrent writers re-sort by file only, which loses the line order if the sort spills.
    with configured(
        archive.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "0"}
    ):
        writer.mode("overwrite").text(folder)
