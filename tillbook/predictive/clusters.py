"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, greatest, lit, log1p, stddev_pop

from tillbook.analytics.customers import compute_rfm_metrics
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize

MEASURES = ("recency_days", "frequency", "monetary")

# k-means|| usually initializes best. Random init yields k centroids even with very few points.
_INIT_MODES = ("k-means||", "k-means||", "random")


def cluster_customers(lines: DataFrame, clusters: int = 5, seed: int = 0) -> DataFrame:
    """Return each customer's RFM metrics and 1-based ``cluster_no``.

    The metrics are skewed and use different units, so they are log-transformed and standardized.
    Several initializations run concurrently, and the lowest-cost model among those with the
    fewest empty clusters is selected.
    """
    rfm_df = compute_rfm_metrics(lines)
    log_cols = [log1p(greatest(name, lit(0))) for name in MEASURES]
    stats = rfm_df.agg(*(array(avg(col), stddev_pop(col)) for col in log_cols)).first()
    standardized_cols = (
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats)
    )
    scaled_df = rfm_df.withColumn("point", array(*standardized_cols))
    features = array_to_vector(F.col("point"))

    points_df = materialize(
        scaled_df.groupBy("point").count().withColumn("features", features)
    )
    k = min(clusters, points_df.count())
    if k < 2:
        return rfm_df.withColumn("cluster_no", lit(1).cast("bigint"))
    predictions_df = _fit_best_model(points_df, k, seed).transform(
        scaled_df.withColumn("features", features)
    )
    cluster_no = (F.col("prediction") + 1).cast("bigint")
    return predictions_df.select(*rfm_df.columns, cluster_no.alias("cluster_no"))


def _fit_best_model(points_df: DataFrame, k: int, seed: int) -> KMeansModel:
    def fit(init_mode: str, init_seed: int) -> tuple[int, float, KMeansModel]:
        params = {"initMode": init_mode, "seed": init_seed, "maxIter": 100, "tol": 0.01}
        model = KMeans(k=k, weightCol="count", **params).fit(points_df)
        empty_cluster_count = k - sum(size > 0 for size in model.summary.clusterSizes)
        return empty_cluster_count, model.summary.trainingCost, model

    jobs = (
        partial(fit, init_mode, seed + i) for i, init_mode in enumerate(_INIT_MODES)
    )
    return min(
        run_concurrently(points_df.sparkSession, jobs), key=lambda result: result[:2]
    )[2]
