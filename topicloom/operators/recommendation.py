"""Related-article recommendations: serving, incremental updates and evaluation."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions import formats
from topicloom.operators.exact_search import SingleScan, exact_index
from topicloom.operators.inference import Scorer
from topicloom.operators.mixtures import keywords_by_topic, with_keywords
from topicloom.operators.neighbors import IndexBuilder, NeighborIndex, as_points
from topicloom.operators.preparation import preprocess_for_model
from topicloom.operators.segmentation import Segmenter
from topicloom.operators.sequential_search import search_in_turn
from topicloom.operators.stored_search import Snapshot

NUM_RELATED_ARTICLES = 5


def score_articles(
    articles: DataFrame, segmenter: Segmenter | None, scorer: Scorer
) -> DataFrame:
    """Preprocess and score articles, replacing raw ``content`` with ``known_tokens`` and ``theta``."""
    return scorer.with_mixtures(preprocess_for_model(scorer.model, articles, segmenter))


class Recommender:
    """Serves batches of ``(request_id, articleid, content)`` requests from one archive.

    The archive is either a stored index, pruned to the cells the requests need, or an ``(articleid, theta)``
    table, indexed lazily on the first batch. Either way, a stream can reuse the recommender.
    """

    def __init__(
        self,
        segmenter: Segmenter | None,
        scorer: Scorer,
        archive: Snapshot | DataFrame,
        k: int = NUM_RELATED_ARTICLES,
    ):
        self._segmenter = segmenter
        self._scorer = scorer
        self._archive = archive
        self._k = k

    @cached_property
    def _index(self) -> NeighborIndex:
        return self._searcher(exact_index)

    def _searcher(self, index_builder: IndexBuilder) -> NeighborIndex:
        if isinstance(self._archive, Snapshot):
            return self._archive.searcher(self._k)
        return index_builder(as_points(self._archive, "articleid", "theta"), self._k)

    def _as_queries(self, requests: DataFrame) -> DataFrame:
        scored = score_articles(requests, self._segmenter, self._scorer).dropDuplicates(
            ["request_id"]
        )
        return as_points(scored, "request_id", "theta", _if_scorable(F.lit(0)))

    def with_neighbors(self, requests: DataFrame) -> DataFrame:
        """Return one row per request with its mixture and ``neighbors``. Requests with no known terms get no neighbors."""
        return self._index.search(self._as_queries(requests))

    def recommendations(self, requests: DataFrame) -> DataFrame:
        """Return ``(request_id, articleid, recommendation)``, where the recommendation is ``{id:n1,n2,...}`` or null."""
        search_results = self.with_neighbors(
            requests.select("request_id", "articleid", "content")
        )
        return as_recommendations(search_results, "request_id")

    def responses(self, requests: DataFrame, keywords: DataFrame) -> DataFrame:
        """Replace ``content`` with ``response``: ``n1,n2,...:word,word,...``, or null if unscorable.

        The words are the keywords of the top two topics, looked up in the ``(id, terms)`` table.
        """
        return self.responder(keywords)(requests)

    def lone_response(self, request: DataFrame, keywords: DataFrame) -> DataFrame:
        """Compute :meth:`responses` for exactly one request. An archive without a stored index is scanned, not indexed."""
        search_results = self._searcher(SingleScan).search(self._as_queries(request))
        return _build_responses(
            request,
            search_results,
            keywords_by_topic(keywords, self._scorer.topic_count),
        )

    def responder(self, keywords: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Return a function that computes :meth:`responses` per batch, with the keywords prepared only once."""
        topic_keywords = keywords_by_topic(keywords, self._scorer.topic_count)
        return lambda requests: _build_responses(
            requests, self.with_neighbors(requests), topic_keywords
        )


def responses_in_turn(
    scored: DataFrame, archive: Snapshot, keywords: DataFrame, *order_by: str
) -> DataFrame:
    """Return ``(request_id, articleid, appid, response)`` for scored requests, as if upserted one at a time.

    Each response matches :meth:`Recommender.responses` on the archive after upserting all earlier requests
    in ``order_by`` order. ``keywords`` come from :func:`keywords_by_topic`. Only cells in which an article
    is replaced need a sequential search. The others are searched directly in the snapshot.
    """
    k = NUM_RELATED_ARTICLES
    upserts = as_points(scored.filter(F.col("known_tokens") > 0), "articleid", "theta")
    affected_cells = archive.cells_holding(upserts)
    partial_results = search_in_turn(
        as_points(archive.only(affected_cells).articles(), "articleid", "theta"),
        upserts,
        k,
        *order_by
    )
    partial_results = partial_results.withColumn(
        "id", F.col("request_id")
    ).withColumnRenamed("neighbors", "so_far")
    search_results = (
        archive.without(affected_cells)
        .searcher(k)
        .search(partial_results, within=F.get("so_far", k - 1)["distance"])
    )
    search_results = search_results.withColumn(
        "neighbors", F.slice(F.sort_array(F.concat("so_far", "neighbors")), 1, k)
    )
    search_results = search_results.unionByName(
        scored.filter(F.col("known_tokens") == 0), allowMissingColumns=True
    )
    return _build_responses(
        scored.select("request_id", "articleid", "appid"), search_results, keywords
    )


def as_recommendations(search_results: DataFrame, key: str) -> DataFrame:
    """Convert rows with ``neighbors`` to the recommendation table schema."""
    recommendation = formats.format_recommendation(
        F.col("articleid"), F.col("neighbors.neighbor_id")
    )
    return search_results.select(
        key, "articleid", recommendation.alias("recommendation")
    )


def find_changed_neighbors(
    existing_points: DataFrame, new_points: DataFrame, k: int
) -> DataFrame:
    """Return the existing points whose ``neighbors`` change when ``new_points`` are added.

    Each row has its updated ``neighbors`` and the ``new_ids`` among them. Only the new points are
    searched, and only within the distance of each existing point's current k-th neighbor.
    """
    existing_points = existing_points.withColumnRenamed("neighbors", "before")
    search_results = exact_index(new_points, k).search(
        existing_points, within=F.get("before", k - 1)["distance"]
    )
    merged_neighbors = F.slice(F.sort_array(F.concat("before", "neighbors")), 1, k)
    new_ids = F.array_except(
        F.col("neighbors.neighbor_id"), F.col("before.neighbor_id")
    )
    return (
        search_results.withColumn("neighbors", merged_neighbors)
        .withColumn("new_ids", new_ids)
        .filter(F.size("new_ids") > 0)
        .drop("before")
    )


def count_exposure(archive: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Count how often each article appears as a ``neighbor_id``, in total and with ``neighbor_rank`` 1."""
    counts = neighbors.groupBy(F.col("neighbor_id").alias("articleid")).agg(
        F.count("*").alias("times_recommended"),
        F.count_if(F.col("neighbor_rank") == 1).alias("times_first"),
    )
    exposure = archive.select("articleid", "appid").join(counts, "articleid", "left")
    return exposure.fillna(0, ["times_recommended", "times_first"])


def measure_recall(exact: DataFrame, approximate: DataFrame) -> DataFrame:
    """Compare approximate and exact ``neighbors`` for each ``id`` with at least one exact neighbor."""
    joined = (
        exact.select("id", F.col("neighbors").alias("exact"))
        .filter(F.size("exact") > 0)
        .join(approximate.select("id", F.col("neighbors").alias("approximate")), "id")
    )
    shared_count = F.size(
        F.array_intersect("exact.neighbor_id", "approximate.neighbor_id")
    )
    return joined.select(
        "id",
        shared_count.alias("shared_count"),
        (shared_count / F.size("exact")).alias("recall"),
        F.array_max("exact.distance").alias("exact_distance"),
        F.array_max("approximate.distance").alias("approx_distance"),
    )


def compare_order_counts(
    exact: DataFrame, candidates: DataFrame, orders: int, k: int
) -> DataFrame:
    """Measure the cost and accuracy of approximate search for each ``order_count`` from 1 to ``orders``.

    ``candidates`` come from a z-order index, and ``exact`` holds each query's ground-truth ``neighbors``.
    ``recall`` is the fraction of results no farther than the true k-th neighbor, and ``distance_ratio``
    is the sum of approximate distances divided by the sum of exact distances.
    """
    sorted_candidates = F.sort_array(
        F.collect_list(F.struct("distance", "neighbor_id", "first_order"))
    )
    candidates_by_query = candidates.groupBy("id").agg(sorted_candidates.alias("found"))
    trials = (
        candidates_by_query.join(
            exact.select("id", F.col("neighbors.distance").alias("truth")), "id"
        )
        .withColumn("order_count", F.explode(F.sequence(F.lit(1), F.lit(orders))))
        .withColumn(
            "found",
            F.filter(
                "found", lambda candidate: candidate.first_order < F.col("order_count")
            )["distance"],
        )
    )
    top_k = F.slice("found", 1, k)
    max_exact_distance = F.array_max("truth")

    def sum_distances(distances: Column) -> Column:
        return F.sum(
            F.aggregate(distances, F.lit(0.0), lambda acc, distance: acc + distance)
        )

    metrics = trials.groupBy("order_count").agg(
        F.sum(F.size("found")).alias("candidate_count"),
        (
            F.sum(
                F.size(F.filter(top_k, lambda distance: distance <= max_exact_distance))
            )
            / F.sum(F.size(top_k))
        ).alias("recall"),
        F.try_divide(sum_distances(top_k), sum_distances(F.col("truth"))).alias(
            "distance_ratio"
        ),
    )
    order_counts = exact.sparkSession.range(1, orders + 1).selectExpr(
        "int(id) AS order_count"
    )
    return order_counts.join(metrics, "order_count", "left").fillna(
        {"candidate_count": 0}
    )


def _build_responses(
    requests: DataFrame, search_results: DataFrame, keywords: DataFrame
) -> DataFrame:
    response = formats.response(F.col("neighbors.neighbor_id"), F.col("keywords"))
    tagged = with_keywords(search_results, keywords)
    return tagged.select(
        *requests.drop("content").columns, _if_scorable(response).alias("response")
    )


def _if_scorable(value: Column) -> Column:
    return F.when(F.col("known_tokens") > 0, value)
