"""Jobs that compute, store and maintain the topic mixtures of articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.cluster import broadcast_if_small, checkpoint
from topicloom.functions.formats import format_mixture_line
from topicloom.jobs.publishing import encode_mixtures
from topicloom.operators.archive import (
    archive_from_lines,
    get_latest_batch_mixtures,
    merge_mixtures,
)
from topicloom.operators.inference import Scorer
from topicloom.operators.preparation import drop_null_content
from topicloom.operators.recommendation import score_articles
from topicloom.operators.segmentation import Segmenter
from topicloom.operators.stored_index import SearchIndex
from topicloom.sources.buckets import BucketedTable
from topicloom.sources.lines import write_lines
from topicloom.sources.tables import Table, filter_new_rows


def write_mixture_lines(scored: DataFrame, folder: str) -> str:
    """Write each ``(articleid, theta)`` row as an ``(id,[weights])`` line and return the committed path."""
    return write_lines(
        scored, format_mixture_line(F.col("articleid"), F.col("theta")), folder
    )


def compute_article_mixtures(
    articles: DataFrame, segmenter: Segmenter | None, scorer: Scorer
) -> DataFrame:
    """Return one ``(articleid, appid, theta)`` row per article with non-null ``content``."""
    scored = score_articles(drop_null_content(articles), segmenter, scorer)
    return scored.select("articleid", "appid", "theta").dropDuplicates(["articleid"])


def score_to_table(
    articles: DataFrame, segmenter: Segmenter | None, scorer: Scorer, table: Table
) -> None:
    """Score raw articles and overwrite the published table with their mixtures."""
    table.replace(
        encode_mixtures(compute_article_mixtures(articles, segmenter, scorer))
    )


def index_missing(
    articles: DataFrame, segmenter: Segmenter | None, scorer: Scorer, index: Table
) -> DataFrame:
    """Score only the articles missing from the index, append them, and return the new rows."""
    # Compare ids first to avoid shuffling article content when only a few articles are missing.
    missing_ids = broadcast_if_small(
        filter_new_rows(index, articles.select("articleid").distinct(), "articleid")
    )
    new_mixtures = checkpoint(
        compute_article_mixtures(
            articles.join(missing_ids, "articleid", "left_semi"), segmenter, scorer
        )
    )
    index.append(new_mixtures)
    return new_mixtures


def compact_mixture_lines(lines: DataFrame, topic_count: int, archive: Table) -> None:
    """Overwrite the archive table with the mixtures parsed from ``lines``."""
    archive.replace(archive_from_lines(lines, topic_count))


def upsert_mixtures(batch: DataFrame, topic_count: int, archive: Table) -> DataFrame:
    """Upsert a batch's valid mixtures into the archive table and return which were inserted or updated.

    For a :class:`BucketedTable`, only the buckets of the batch's articles are read and rewritten.
    """
    updates = checkpoint(get_latest_batch_mixtures(batch, topic_count))
    target = (
        archive.buckets_of(updates) if isinstance(archive, BucketedTable) else archive
    )
    merged, outcomes = merge_mixtures(target.read(), updates)
    outcomes = checkpoint(outcomes)
    target.replace(merged)
    return outcomes


def build_search_index(lines: DataFrame, topic_count: int, index: SearchIndex) -> None:
    """Build the search index from mixture lines. Subsequent searches do not need the source lines."""
    index.build(archive_from_lines(lines, topic_count), topic_count)


def merge_into_index(batch: DataFrame, index: SearchIndex) -> None:
    """Upsert each article's latest valid mixture from a batch of ``(query_id, articleid, appid, theta)`` rows."""
    index.merge(get_latest_batch_mixtures(batch, index.current().topic_count))


def delete_app_from_index(appid: int, index: SearchIndex) -> None:
    """Delete all of an app's articles from the index."""
    index.withdraw(index.current().articles().filter(F.col("appid") == appid))
