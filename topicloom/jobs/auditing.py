"""Read-only jobs that audit and evaluate a stored model and index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint
from topicloom.functions.vectors import euclidean_distance, argmax
from topicloom.jobs.indexing import compute_article_mixtures
from topicloom.operators.archive import latest_per_key, filter_searchable
from topicloom.operators.exact_search import exact_index
from topicloom.operators.inference import Scorer
from topicloom.operators.neighbors import as_points
from topicloom.operators.recommendation import NUM_RELATED_ARTICLES
from topicloom.operators.segmentation import Segmenter


def audit_archive(
    articles: DataFrame, archive: DataFrame, segmenter: Segmenter | None, scorer: Scorer
) -> DataFrame:
    """Compare each stored mixture with one recomputed from the article's current content.

    ``status`` is ``orphaned`` if the article does not exist, ``unscorable`` if it has no in-vocabulary terms,
    ``missing`` if it has no stored mixture, ``changed`` if the dominant topics differ, and ``same`` otherwise.
    """
    article_ids = articles.select("articleid", F.lit(True).alias("listed")).distinct()
    rescored = filter_searchable(
        compute_article_mixtures(articles, segmenter, scorer)
    ).selectExpr("articleid", "theta AS fresh")
    stored = archive.selectExpr("articleid", "theta AS stored")
    joined = article_ids.join(rescored, "articleid", "left").join(
        stored, "articleid", "full"
    )
    stored_topic = argmax(F.col("stored"))
    fresh_topic = argmax(F.col("fresh"))
    status = (
        F.when(F.isnull("listed"), "orphaned")
        .when(F.isnull("fresh"), "unscorable")
        .when(F.isnull("stored"), "missing")
        .when(stored_topic != fresh_topic, "changed")
        .otherwise("same")
    )
    distance = F.when(
        F.isnotnull("stored") & F.isnotnull("fresh"),
        euclidean_distance("stored", "fresh"),
    )
    return joined.select(
        "articleid",
        status.alias("status"),
        stored_topic.alias("stored_topic"),
        fresh_topic.alias("fresh_topic"),
        distance.alias("distance"),
    )


def evaluate_split_half_retrieval(
    documents: DataFrame, scorer: Scorer, k: int = NUM_RELATED_ARTICLES
) -> DataFrame:
    """Evaluate a model without labels by querying all second halves with each article's first half.

    ``documents`` holds keyed lines, deduplicated to the last line per article. Articles with fewer than
    two in-vocabulary tokens are excluded. ``own_rank`` is null if the article's own second half is not
    among the ``k`` nearest neighbors.
    """
    latest_docs = latest_per_key(
        documents, "articleid", "file_name", "line_pos"
    ).select("articleid", "text")
    token_count = F.size("terms")
    midpoint = F.shiftright(F.size("terms"), 1)
    split_docs = (
        scorer.with_known_terms(latest_docs)
        .filter(token_count >= 2)
        .select(
            "articleid",
            token_count.cast("long").alias("tokens"),
            F.array_join(F.slice("terms", 1, midpoint), " ").alias("text"),
            F.array_join(F.slice("terms", midpoint + 1, token_count), " ").alias(
                "rest"
            ),
        )
    )
    first_scored = scorer.with_mixtures(split_docs).selectExpr(
        "articleid", "tokens", "theta AS head", "rest AS text"
    )
    scored_halves = checkpoint(
        scorer.with_mixtures(first_scored).selectExpr(
            "articleid", "tokens", "head", "theta AS tail"
        )
    )
    second_half_index = exact_index(as_points(scored_halves, "articleid", "tail"), k)
    own_rank = F.array_position("neighbors.neighbor_id", F.col("articleid")).cast("int")
    return second_half_index.search(
        as_points(scored_halves, "articleid", "head")
    ).select(
        "articleid",
        F.col("tokens").alias("known_tokens"),
        F.col("neighbors")[0]["neighbor_id"].alias("nearest_id"),
        F.nullifzero(own_rank).alias("own_rank"),
        euclidean_distance("head", "tail").alias("own_distance"),
    )


def share_found(results: DataFrame) -> float | None:
    """Return the fraction of :func:`evaluate_split_half_retrieval` rows that retrieved their own second half.

    Returns ``None`` if ``results`` is empty.
    """
    return results.agg(F.try_divide(F.count("own_rank"), F.count("*"))).first()[0]
