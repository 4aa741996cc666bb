"""Jobs that compute and store related-article recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint
from topicloom.operators.exact_search import exact_index
from topicloom.operators.mixtures import filter_valid_mixtures
from topicloom.operators.neighbors import (
    IndexBuilder,
    as_points,
    explode_neighbors,
    knn_self_join,
)
from topicloom.operators.recommendation import (
    NUM_RELATED_ARTICLES,
    Recommender,
    as_recommendations,
)
from topicloom.operators.stored_index import SearchIndex
from topicloom.sources.tables import Table


def create_single_request_df(
    spark: SparkSession, articleid: int, content: str, appid: int | None = None
) -> DataFrame:
    """Create a single-row request DataFrame for an article."""
    schema = "request_id bigint, articleid bigint, appid bigint, content string"
    return spark.createDataFrame([(0, articleid, appid, content)], schema).coalesce(1)


def recommend_for_article(
    recommender: Recommender,
    keywords: DataFrame,
    articleid: int,
    appid: int | None,
    html: str,
) -> str | None:
    """Return an article's related ids and keywords as ``3,12,9:word,word``, or ``None`` if it has no known terms."""
    request = create_single_request_df(keywords.sparkSession, articleid, html, appid)
    return recommender.lone_response(request, keywords).first().response


def recommend_for_requests(
    requests: DataFrame, recommender: Recommender, table: Table
) -> DataFrame:
    """Overwrite ``table`` with the recommendations for raw requests.

    Returns a row for every request. Rows with a null recommendation are returned but not stored.
    """
    recommendations = checkpoint(recommender.recommendations(requests))
    _replace_recommendations(table, recommendations)
    return recommendations


def recommend_for_mixtures(
    queries: DataFrame, archive: DataFrame, table: Table, k: int = NUM_RELATED_ARTICLES
) -> None:
    """Overwrite ``table`` with the recommendations for ``(query_id, articleid, theta)`` rows."""
    index = exact_index(as_points(archive, "articleid", "theta"), k)
    search_results = index.search(as_points(queries, "query_id", "theta"))
    _replace_recommendations(table, as_recommendations(search_results, "query_id"))


def search_index(
    queries: DataFrame, index: SearchIndex, k: int = NUM_RELATED_ARTICLES
) -> DataFrame:
    """Return the ranked neighbours of each valid ``(query_id, theta)`` row from the current index snapshot."""
    snapshot = index.current()
    query_points = as_points(
        filter_valid_mixtures(
            queries.select("query_id", "theta"), snapshot.topic_count
        ),
        "query_id",
        "theta",
    )
    return explode_neighbors(
        snapshot.searcher(k).search(query_points.drop("theta")), "query_id"
    )


def write_related_articles(
    archive: DataFrame,
    table: Table,
    k: int = NUM_RELATED_ARTICLES,
    build_index: IndexBuilder = exact_index,
) -> None:
    """Overwrite ``table`` with each archived article's ``k`` nearest neighbours, excluding itself."""
    points = as_points(archive, "articleid", "theta").select("id", "group", "vector")
    related = knn_self_join(points, k, build_index).withColumnRenamed("id", "articleid")
    table.replace(explode_neighbors(related, "articleid"))


def _replace_recommendations(table: Table, recommendations: DataFrame) -> None:
    table.replace(recommendations.filter(F.col("recommendation").isNotNull()))
