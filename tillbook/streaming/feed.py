"""Read and replay the change feed as a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillbook.operators.rows import split_by_range
from tillbook.schemas import CHANGES, to_ddl
from tillbook.sources.scratch import create_temp_folder
from tillbook.streaming.job import StreamJob

# Approximate input size per micro-batch when processing a backlog.
BYTES_PER_BATCH = 64 << 30


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that includes old files, which Spark skips by default."""
    return spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)


def read_feed(
    spark: SparkSession, folder: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream changes from the Parquet files arriving in ``folder``, using the declared schema."""
    reader = create_file_stream_reader(spark).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.schema(to_ddl(CHANGES)).parquet(folder)


def replay(changes_df: DataFrame, job: StreamJob, num_deliveries: int = 3) -> DataFrame:
    """Replay recorded changes through ``job`` in arrival order and return its report.

    The job stops after each delivery and resumes from its checkpoint for the next.
    """
    spark = changes_df.sparkSession
    landing_dir = create_temp_folder(spark)
    for delivery_df in split_by_range(changes_df, "received_at", num_deliveries):
        delivery_df.write.parquet(landing_dir, "append")
        job.start(read_feed(spark, landing_dir)).awaitTermination()
    return job.report()
