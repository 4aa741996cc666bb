"""Exact nearest-neighbor queries over the archive."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint
from topicloom.functions.vectors import MAX_COORDINATE, dequantize, all_in_range
from topicloom.jobs.indexing import merge_into_index, delete_app_from_index
from topicloom.jobs.recommending import (
    recommend_for_mixtures,
    write_related_articles,
    search_index,
)
from topicloom.operators.archive import get_latest_batch_mixtures
from topicloom.operators.exact_search import exact_index
from topicloom.operators.neighbors import (
    as_points,
    explode_neighbors,
    knn_self_join,
    with_distance_from,
)
from topicloom.operators.ranking import with_row_index
from topicloom.operators.recommendation import (
    NUM_RELATED_ARTICLES,
    find_changed_neighbors,
    count_exposure,
)
from topicloom.plans.inputs import TOPIC_COUNT, InputCatalog
from topicloom.plans.mixtures import ARCHIVE_SQL, MERGED_ARCHIVE_SQL, VALID_QUERIES_SQL

# Topic mixture used as the query vector for single-point searches.
PROBE_VECTOR = [
    {3: 0.5, 7: 0.25, 11: 0.25}.get(topic, 0.0) for topic in range(TOPIC_COUNT)
]

# Shared SQL fragments. The statements below compare all pairs, so they only suit small inputs.
_QUANTIZED_SQL = "list_transform(theta, lambda x: trunc(x::DOUBLE * 100000)) AS vector"

POINTS_SQL = f"""
stored AS (SELECT articleid AS id, *, {_QUANTIZED_SQL} FROM ({ARCHIVE_SQL})),
asking AS (SELECT query_id AS id, *, {_QUANTIZED_SQL} FROM ({VALID_QUERIES_SQL}))
"""

DISTANCE_SQL = "list_distance(a.vector, b.vector) / 100000"

_NEIGHBOR_SQL = f"""
row_number() OVER (PARTITION BY a.id ORDER BY {DISTANCE_SQL}, b.id)::INTEGER AS neighbor_rank,
b.id AS neighbor_id, {DISTANCE_SQL} AS distance
"""

_FROM_PROBE_SQL = f"""
WITH {POINTS_SQL}, probe AS (SELECT 0 AS id, {PROBE_VECTOR} AS theta, {_QUANTIZED_SQL})
SELECT {_NEIGHBOR_SQL}, b.vector FROM probe AS a, stored AS b
"""

NEAREST_TO_PROBE_SQL = f"""
SELECT neighbor_rank, neighbor_id AS articleid, distance,
    list_transform(vector, lambda x: x / 100000) AS theta
FROM ({_FROM_PROBE_SQL})
WHERE neighbor_rank <= 5
"""


def nearest_to_point(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five stored articles nearest to the probe vector, with their dequantized vectors."""
    distances = with_distance_from(
        InputCatalog(spark, folder).archive_points(), PROBE_VECTOR
    )
    nearest = distances.orderBy("distance", "articleid").limit(NUM_RELATED_ARTICLES)
    return with_row_index(nearest, "place", "distance", "articleid").select(
        (F.col("place") + 1).cast("int").alias("neighbor_rank"),
        "articleid",
        "distance",
        dequantize(F.col("vector")).alias("theta"),
    )


ARCHIVE_RANKED_BY_DISTANCE_SQL = f"""
SELECT neighbor_id AS articleid, neighbor_rank::BIGINT AS neighbor_rank, distance
FROM ({_FROM_PROBE_SQL})
"""


def rank_archive_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the whole archive by distance from the probe vector, for paginating related articles."""
    distances = with_distance_from(
        InputCatalog(spark, folder).archive_points(), PROBE_VECTOR
    )
    ranked = with_row_index(
        distances.select("articleid", "distance"), "place", "distance", "articleid"
    )
    return ranked.select(
        "articleid", (F.col("place") + 1).alias("neighbor_rank"), "distance"
    )


EXACT_NEIGHBORS_SQL = f"""
WITH {POINTS_SQL}
SELECT query_id, {_NEIGHBOR_SQL} FROM asking AS a, stored AS b QUALIFY neighbor_rank <= 5
"""


def knn_join_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest stored articles for each newly scored article."""
    inputs = InputCatalog(spark, folder)
    index = exact_index(inputs.archive_points(), NUM_RELATED_ARTICLES)
    return explode_neighbors(index.search(inputs.query_points()), "query_id")


NEIGHBORS_WITHIN_APP_SQL = f"""
WITH {POINTS_SQL}
SELECT query_id, neighbor_rank, appid, neighbor_id, distance
FROM (SELECT query_id, appid, {_NEIGHBOR_SQL} FROM asking AS a JOIN stored AS b USING (appid))
WHERE neighbor_rank <= 5
"""


def knn_within_app(spark: SparkSession, folder: str) -> DataFrame:
    """Return each query's five nearest articles within the same app, even when app sizes are skewed."""
    inputs = InputCatalog(spark, folder)
    app_id = F.col("appid")
    results = exact_index(inputs.archive_points(app_id), NUM_RELATED_ARTICLES).search(
        inputs.query_points(app_id)
    )
    neighbors = explode_neighbors(results, "query_id", "appid")
    return neighbors.select(
        "query_id", "neighbor_rank", "appid", "neighbor_id", "distance"
    )


RELATED_ARCHIVE_SQL = f"""
WITH {POINTS_SQL}
SELECT a.articleid, {_NEIGHBOR_SQL}
FROM stored AS a JOIN stored AS b ON a.id <> b.id
QUALIFY neighbor_rank <= 5
"""


def knn_whole_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five nearest neighbors of every archived article to a table and return its rows."""
    inputs = InputCatalog(spark, folder)
    table = inputs.scratch_table("related")
    write_related_articles(inputs.archive(), table)
    return table.read()


EMBEDDING_NEIGHBORS_SQL = f"""
WITH points AS (
    SELECT vec_id AS id, embedding AS theta, {_QUANTIZED_SQL}
    FROM embeddings
    WHERE len(embedding) > 0
        AND len(list_filter(embedding, lambda x: abs(x) <= 1000)) = len(embedding)
)
SELECT a.id AS vec_id, {_NEIGHBOR_SQL}
FROM points AS a JOIN points AS b ON a.id <> b.id AND len(a.vector) = len(b.vector)
QUALIFY neighbor_rank <= 5
"""


def knn_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid embedding's five nearest neighbors of the same dimension."""
    embedding = F.col("embedding")
    embeddings = InputCatalog(spark, folder).read_spread("embeddings")
    valid_embeddings = embeddings.filter(
        all_in_range(embedding, -MAX_COORDINATE, MAX_COORDINATE)
    )
    points = as_points(
        valid_embeddings, "vec_id", "embedding", group=F.size(embedding)
    ).drop("embedding")
    return explode_neighbors(
        knn_self_join(points, NUM_RELATED_ARTICLES, exact_index), "vec_id"
    )


RECOMMENDATIONS_SQL = f"""
SELECT query_id, articleid,
    '{{' || articleid || ':' || string_agg(neighbor_id, ',' ORDER BY neighbor_rank) || '}}'
        AS recommendation
FROM ({EXACT_NEIGHBORS_SQL}) JOIN query_points USING (query_id)
GROUP BY query_id, articleid
"""


def replace_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the recommendation table with results for the scored articles and return its rows."""
    inputs = InputCatalog(spark, folder)
    table = inputs.scratch_table("recommendations")
    recommend_for_mixtures(inputs.queries(), inputs.archive(), table)
    return table.read()


CHANGED_NEIGHBORS_SQL = f"""
WITH {POINTS_SQL}, everything AS (
    SELECT id, vector, false AS is_new FROM stored
    UNION ALL
    SELECT articleid, arg_max(vector, query_id), true
    FROM asking ANTI JOIN stored USING (articleid)
    GROUP BY articleid
), nearest AS (
    SELECT a.articleid, {_NEIGHBOR_SQL}, is_new
    FROM stored AS a JOIN everything AS b ON a.id <> b.id
    QUALIFY neighbor_rank <= 5
)
SELECT * FROM nearest QUALIFY bool_or(is_new) OVER (PARTITION BY articleid)
"""


def refresh_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the updated five nearest neighbors of each stored article affected by new articles."""
    inputs = InputCatalog(spark, folder)
    archive_points = inputs.archive_points().drop("appid", "theta")
    current_neighbors = checkpoint(
        knn_self_join(archive_points, NUM_RELATED_ARTICLES, exact_index)
    )
    latest_mixtures = get_latest_batch_mixtures(
        inputs.read("query_points"), TOPIC_COUNT
    )
    new_points = as_points(
        latest_mixtures.join(current_neighbors, "articleid", "left_anti"),
        "articleid",
        "theta",
    )
    changed = find_changed_neighbors(
        current_neighbors, new_points, NUM_RELATED_ARTICLES
    )
    neighbors = explode_neighbors(changed, "articleid", "new_ids")
    return neighbors.withColumn(
        "is_new", F.array_contains("new_ids", F.col("neighbor_id"))
    ).drop("new_ids")


NEIGHBORS_BY_INDEX_VERSION_SQL = f"""
WITH {POINTS_SQL}, merged AS (
    SELECT articleid AS id, appid, {_QUANTIZED_SQL} FROM ({MERGED_ARCHIVE_SQL})
), largest AS (
    SELECT appid FROM merged WHERE appid IS NOT NULL GROUP BY appid ORDER BY count(*) DESC, appid LIMIT 1
), versions AS (
    SELECT 1 AS index_version, id, vector FROM stored
    UNION ALL SELECT 2, id, vector FROM merged
    UNION ALL SELECT 3, id, vector FROM merged ANTI JOIN largest USING (appid)
)
SELECT index_version, query_id,
    row_number() OVER (PARTITION BY index_version, query_id ORDER BY {DISTANCE_SQL}, b.id)::INTEGER AS neighbor_rank,
    b.id AS neighbor_id, {DISTANCE_SQL} AS distance
FROM asking AS a, versions AS b
QUALIFY neighbor_rank <= 5
"""


def maintain_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Search a stored index after each step: building it, upserting new mixtures, and deleting its largest app."""
    inputs = InputCatalog(spark, folder)
    index = inputs.search_index()
    batch = inputs.read("query_points")
    results = [search_index(batch, index)]
    merge_into_index(batch, index)
    results.append(search_index(batch, index))
    app_counts = (
        index.current().articles().dropna(subset="appid").groupBy("appid").count()
    )
    if largest_app := app_counts.orderBy(F.desc("count"), "appid").first():
        delete_app_from_index(largest_app.appid, index)
    results.append(search_index(batch, index))
    versioned = (
        df.select(F.lit(version).alias("index_version"), "*")
        for version, df in enumerate(results, start=1)
    )
    return reduce(DataFrame.union, versioned)


RECOMMENDATION_EXPOSURE_SQL = f"""
SELECT articleid, appid, count(neighbor_id) AS times_recommended,
    count(*) FILTER (neighbor_rank = 1) AS times_first
FROM ({ARCHIVE_SQL}) LEFT JOIN ({EXACT_NEIGHBORS_SQL}) ON neighbor_id = articleid
GROUP BY articleid, appid
"""


def most_recommended(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each stored article is recommended, to find those with excessive or no exposure."""
    inputs = InputCatalog(spark, folder)
    archive = checkpoint(inputs.archive_points().drop("theta"))
    results = exact_index(archive, NUM_RELATED_ARTICLES).search(inputs.query_points())
    return count_exposure(archive, explode_neighbors(results))
