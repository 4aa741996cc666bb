"""Build and update the archive, which holds one searchable ``(articleid, appid, theta)`` row per article."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.cluster import broadcast_if_small, checkpoint
from topicloom.functions.vectors import has_nonzero_weight
from topicloom.operators.mixtures import filter_valid_mixtures
from topicloom.sources.lines import parse_mixture_lines, filter_valid_lines


def latest_per_key(df: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Return the last row for each key, ordered by ``order_cols`` ascending with nulls first.

    Partial aggregation runs before the shuffle, so hot keys do not cause skew.
    """
    value_cols = [name for name in df.columns if name != key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("latest")
    return df.groupBy(key).agg(latest).select(key, "latest.*")


def parse_latest_mixtures(lines: DataFrame, topic_count: int) -> DataFrame:
    """Return each article's latest valid mixture by file name and line position. It may be all zeros."""
    mixtures = filter_valid_lines(parse_mixture_lines(lines, topic_count))
    latest_df = latest_per_key(mixtures, "articleid", "file_name", "line_pos")
    return latest_df.select("articleid", "appid", "theta")


def filter_searchable(mixtures: DataFrame) -> DataFrame:
    """Drop articles with no in-vocabulary terms, whose zero vectors would all be each other's neighbours."""
    return mixtures.filter(has_nonzero_weight(F.col("theta")))


def archive_from_lines(lines: DataFrame, topic_count: int) -> DataFrame:
    """Build the archive from ``(id,[weights])`` text lines."""
    return filter_searchable(parse_latest_mixtures(lines, topic_count))


def get_latest_batch_mixtures(batch: DataFrame, topic_count: int) -> DataFrame:
    """Return the valid mixture with the highest ``query_id`` for each article in a scored batch."""
    latest_df = latest_per_key(
        filter_valid_mixtures(batch, topic_count), "articleid", "query_id"
    )
    return latest_df.select("articleid", "appid", "theta")


def merge_mixtures(
    archive: DataFrame, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert ``updates`` and return the merged archive and the ``outcome`` for each incoming ``articleid``.

    Only the incoming ids are joined to the archive, so a small batch does not shuffle it.
    """
    updates = checkpoint(updates)
    update_ids = broadcast_if_small(checkpoint(updates, "articleid"))
    unchanged_df = archive.select(updates.columns).join(
        update_ids, "articleid", "left_anti"
    )
    matched_df = archive.join(update_ids, "articleid", "left_semi")
    updated_df = matched_df.select("articleid", F.lit("updated").alias("outcome"))
    outcomes = (
        updates.select("articleid")
        .join(updated_df, "articleid", "left")
        .fillna({"outcome": "inserted"})
    )
    return unchanged_df.unionByName(updates), outcomes
