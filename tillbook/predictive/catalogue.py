"""Predict sub-categories from product names using leave-one-out naive Bayes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    expr,
    isnotnull,
    log,
    log1p,
    rint,
    struct,
    when,
)

from tillbook.functions import text
from tillbook.operators.joins import Lookup, join_lookups
from tillbook.sources.scratch import materialize

MINIMUM_LABELLED_PRODUCTS = 10

# Pseudocount added for each word, distributed across labels in proportion to their priors.
_SMOOTHING_PSEUDOCOUNT = 2

# Sentinel appended to every name. It is never a real word, so its counts equal the label counts.
_ALL_NAMES_TOKEN = ""


def predict_sub_categories(product_master_df: DataFrame) -> DataFrame:
    """Return the ``predicted_sub_category`` of each named product in ``product_master_df``.

    The model consists only of word counts per label, so a product is excluded from its own
    prediction by subtracting its counts. A mismatch therefore flags the label for review.
    """
    words = array_append(
        expr(text.extract_distinct_words("product_name")), _ALL_NAMES_TOKEN
    )
    named_df = product_master_df.filter("product_name IS NOT NULL")
    products_df = materialize(
        named_df.select("product_id", "sub_category", words.alias("words"))
    )
    labelled_df = products_df.filter("sub_category IS NOT NULL")
    labelled_count = labelled_df.count()
    if labelled_count < MINIMUM_LABELLED_PRODUCTS:
        return products_df.drop("words").withColumn(
            "predicted_sub_category", expr("string(NULL)")
        )

    label = col("sub_category").alias("label")
    word_counts_df = (
        labelled_df.withColumn("word", explode("words")).groupBy("word", label).count()
    )
    label_counts_df = labelled_df.groupBy(label).agg(count("*").alias("label_count"))
    product_words_df = products_df.select(
        "product_id", "sub_category", explode("words").alias("word")
    )
    model_df = join_lookups(word_counts_df, Lookup(label_counts_df, ["label"]))

    held_out_count = col("label").eqNullSafe(col("sub_category")).cast("int")
    training_count = labelled_count - isnotnull("sub_category").cast("int")
    prior = (col("label_count") - held_out_count) / training_count
    word_score = log1p(
        (col("count") - held_out_count) / (prior * _SMOOTHING_PSEUDOCOUNT)
    )
    log_score = when(col("word") == _ALL_NAMES_TOKEN, log(prior)).otherwise(word_score)
    scores_df = (
        join_lookups(product_words_df, Lookup(model_df, ["word"], "inner"))
        .filter(col("count") > held_out_count)
        .groupBy("product_id", "sub_category", "label")
        # Scale and round to integers so the sum is order-independent and ties are deterministic.
        .agg(F.sum(rint(log_score * 1e6)).alias("score"))
    )
    best_label = F.min(struct(-col("score"), "label"))["label"]
    return scores_df.groupBy("product_id", "sub_category").agg(
        best_label.alias("predicted_sub_category")
    )
