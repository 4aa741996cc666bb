"""Top topics, keywords and aggregates derived from topic mixtures. Weights are in the ``theta`` column."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.cluster import broadcast_if_small
from topicloom.functions.formats import format_comma_list
from topicloom.functions.once import explode_once
from topicloom.functions.vectors import (
    sort_entries_ascending,
    has_nonzero_weight,
    top_k_entries,
    is_mixture,
    argmax,
)
from topicloom.kernels.arrays import to_matrix


def filter_valid_mixtures(df: DataFrame, topic_count: int) -> DataFrame:
    """Keep rows whose ``theta`` has one weight in [0, 1] per topic and is not all zero."""
    return df.filter(
        is_mixture(F.col("theta"), topic_count) & has_nonzero_weight(F.col("theta"))
    )


def explode_weights(df: DataFrame, *keys: str) -> DataFrame:
    """Explode ``theta`` into one row per topic: the ``keys``, ``topic_id``, the other columns, and ``weight``."""
    other_cols = [name for name in df.columns if name not in (*keys, "theta")]
    exploded = explode_once(df, "theta", "topic_id", "weight")
    return exploded.select(*keys, F.col("topic_id").cast("long"), *other_cols, "weight")


def get_top_topics(df: DataFrame, key: str, top_n: int) -> DataFrame:
    """Return each row's ``top_n`` topics by weight with their ``topic_rank``, breaking ties by lower topic id."""
    return _explode_ranked_topics(
        df.withColumn("topics", top_k_entries(F.col("theta"), top_n)), key
    )


def rank_topics_ascending(df: DataFrame, key: str) -> DataFrame:
    """Rank all of each row's topics by ascending weight, breaking ties by lower topic id."""
    return _explode_ranked_topics(
        df.withColumn("topics", sort_entries_ascending(F.col("theta"))), key
    )


def keywords_by_topic(keywords: DataFrame, topic_count: int) -> DataFrame:
    """Return one ``(id, terms)`` row per topic from a keyword table that may have been appended to.

    A topic's distinct keyword lists are concatenated in code point order. The result is materialized
    and its size checked here, so it can be reused across batches.
    """
    valid = keywords.filter(
        F.col("id").between(0, topic_count - 1) & (F.length("terms") > 0)
    )
    return broadcast_if_small(
        valid.groupBy("id").agg(
            format_comma_list(F.sort_array(F.collect_set("terms"))).alias("terms")
        )
    )


def with_keywords(df: DataFrame, keywords: DataFrame) -> DataFrame:
    """Add ``first_topic``, ``second_topic`` and their ``keywords`` from :func:`keywords_by_topic`."""
    df = df.withColumn(
        "leaders", top_k_entries(F.col("theta"), 2)["place"].cast("array<long>")
    )
    for index, prefix in enumerate(["first", "second"]):
        lookup = keywords.toDF(f"{prefix}_topic", f"{prefix}_terms")
        df = df.withColumn(f"{prefix}_topic", F.get("leaders", index))
        df = df.join(lookup, f"{prefix}_topic", "left")
    df = df.withColumn("keywords", F.concat_ws(",", "first_terms", "second_terms"))
    return df.drop("leaders", "first_terms", "second_terms")


def aggregate_topic_totals(df: DataFrame, key: str) -> DataFrame:
    """Aggregate ``row_count``, ``leading_count`` and ``weight_sum`` by ``key`` and topic.

    ``leading_count`` is the number of rows where the topic is dominant. All three metrics are
    additive, so totals from separate batches can be summed.
    """
    weights = explode_weights(
        df.select(key, "theta", argmax(F.col("theta")).alias("leader"))
    )
    return weights.groupBy(key, "topic_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("leader") == F.col("topic_id")).alias("leading_count"),
        F.sum("weight").alias("weight_sum"),
    )


def compute_topic_shares(totals: DataFrame, count_col: str) -> DataFrame:
    """Compute ``mean_weight`` from :func:`aggregate_topic_totals` output and rename ``row_count`` to ``count_col``."""
    means = totals.withColumn("mean_weight", F.col("weight_sum") / F.col("row_count"))
    return means.drop("weight_sum").withColumnRenamed("row_count", count_col)


def get_top_articles_per_topic(articles: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` articles by weight for each topic, breaking ties by lower id.

    Only each batch's top candidates reach the window sort, and each task keeps only its local top
    rows before the shuffle, so partitioning by the low-cardinality topic id is not a bottleneck.
    """

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by("articleid")
            top_indices = np.argsort(
                -to_matrix(sorted_batch["theta"]), axis=0, kind="stable"
            )[:top_n]
            yield sorted_batch.take(np.unique(top_indices))

    articles = articles.select("articleid", "theta")
    rank_window = Window.partitionBy("topic_id").orderBy(F.desc("weight"), "articleid")
    return (
        explode_weights(articles.mapInArrow(select_candidates, articles.schema))
        .withColumn("article_rank", F.row_number().over(rank_window))
        .filter(F.col("article_rank") <= top_n)
        .select("topic_id", "article_rank", "articleid", "weight")
    )


def _explode_ranked_topics(df: DataFrame, key: str) -> DataFrame:
    return explode_once(df, "topics", "rank", "topic").select(
        key,
        (F.col("rank") + 1).alias("topic_rank"),
        F.col("topic.place").cast("long").alias("topic_id"),
        "topic.weight",
    )
