"""Query plan inspection and size estimates for broadcast and repartitioning decisions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# A Parquet row group is never split, though cleaning one of this size takes a core several seconds.
_ROW_GROUP_BYTES = 4 << 20
_MIN_TASK_BYTES = 400 << 10
_REPARTITION_BLOCK_ROWS = 512
_SHUFFLE_OPERATORS = (
    "Exchange",
    "SortMergeJoin",
    "ShuffledHashJoin",
    "Aggregate",
    "Window",
    "Sort",
)


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``, without reading data or running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_file_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a file scan or its projection, so its size estimate is reliable."""
    plan = df._jdf.queryExecution().optimizedPlan()
    source = plan.child() if plan.nodeName() == "Project" else plan
    return source.nodeName() == "LogicalRelation"


def combines_rows(df: DataFrame) -> bool:
    """Return whether the plan of ``df`` contains a join, aggregation, window or distinct."""
    patterns = df.sparkSession._jvm.org.apache.spark.sql.catalyst.trees.TreePattern
    plan = df._jdf.queryExecution().withCachedData()
    expensive_patterns = (
        patterns.JOIN(),
        patterns.AGGREGATE(),
        patterns.WINDOW(),
        patterns.DISTINCT_LIKE(),
    )
    return any(map(plan.containsPattern, expensive_patterns))


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size of the files scanned by ``df``."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    file_sources = (
        source for source in sources if source.nodeName() == "LogicalRelation"
    )
    return sum(int(str(source.stats().sizeInBytes())) for source in file_sources)


def shuffles_rows(df: DataFrame) -> bool:
    """Return whether computing ``df`` may require a shuffle. Broadcast joins do not count."""
    nodes = [df._jdf.queryExecution().sparkPlan()]
    for node in nodes:
        children = node.children()
        nodes += map(children.apply, range(children.size()))
    return any(node.nodeName().endswith(_SHUFFLE_OPERATORS) for node in nodes)


def broadcast_threshold(df: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return estimated_bytes(df) <= broadcast_threshold(df)


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a Parquet scan across idle cores, only if it is too small for Spark to split.

    Rows are partitioned by file path and row index. This is unaffected by key skew and, unlike a
    plain ``repartition``, is deterministic without a sort.
    """
    size_bytes = estimated_bytes(scan_df)
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    if num_partitions <= 2 * (size_bytes // _ROW_GROUP_BYTES + 1):
        return scan_df
    block_id = (
        f"hash(_metadata.file_path) + _metadata.row_index div {_REPARTITION_BLOCK_ROWS}"
    )
    partition_id = expr(f"int(pmod({block_id}, {num_partitions}))")
    return (
        scan_df.withColumn("_hand", partition_id)
        .repartitionById(num_partitions, "_hand")
        .drop("_hand")
    )
