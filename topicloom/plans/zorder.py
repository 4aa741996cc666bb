"""Approximate nearest neighbor queries over the archive using Z-order keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint
from topicloom.jobs.recommending import write_related_articles
from topicloom.operators.exact_search import exact_index
from topicloom.operators.key_index import KeyIndex
from topicloom.operators.neighbors import explode_neighbors
from topicloom.operators.recommendation import (
    NUM_RELATED_ARTICLES,
    compare_order_counts,
    measure_recall,
)
from topicloom.operators.zorder import (
    KEY_BITS,
    ZOrderIndex,
    key_to_bit_string,
    find_key_neighbors,
)
from topicloom.plans.inputs import TOPIC_COUNT, InputCatalog
from topicloom.plans.neighbors import DISTANCE_SQL, EXACT_NEIGHBORS_SQL, POINTS_SQL
from topicloom.sources.files import create_scratch_folder

_KEY_SQL = """
array_to_string(
    list_transform(range(340), lambda i: (vector[i % 20 + 1]::BIGINT >> (16 - i // 20)) & 1), ''
) AS z_key
"""

_INDEXED_SQL = f"""
WITH {POINTS_SQL}, indexed AS (
    SELECT *, row_number() OVER (ORDER BY z_key, id) - 1 AS z_rank
    FROM (SELECT *, {_KEY_SQL} FROM stored)
)
"""

KEY_INDEX_SQL = f"{_INDEXED_SQL} SELECT articleid, z_key, z_rank FROM indexed"


def zorder_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the archived articles sorted by Z-order (bit-interleaved) key, and read them back."""
    entries = _build_key_index(InputCatalog(spark, folder)).read()
    bit_string = key_to_bit_string(F.col("z_key"), TOPIC_COUNT * KEY_BITS)
    return entries.select(
        F.col("id").alias("articleid"), bit_string.alias("z_key"), "z_rank"
    )


KEY_NEIGHBORS_SQL = f"""
{_INDEXED_SQL}, placed AS (
    SELECT *,
        (SELECT count(*) FROM indexed WHERE indexed.z_key < keyed.z_key) AS smaller,
        (SELECT count(*) FROM indexed WHERE indexed.z_key >= keyed.z_key) AS larger
    FROM (SELECT *, {_KEY_SQL} FROM asking) AS keyed
)
SELECT query_id, b.id AS neighbor_id,
    CASE WHEN z_rank < smaller THEN 'below' ELSE 'above' END AS side, {DISTANCE_SQL} AS distance
FROM placed AS a JOIN indexed AS b
    ON z_rank >= smaller - greatest(5, 10 - larger) AND z_rank < smaller + greatest(5, 10 - smaller)
"""


def zorder_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each query's ten neighbors in the stored Z-order index, with their exact distances."""
    inputs = InputCatalog(spark, folder)
    candidates = _build_key_index(inputs).neighbors(
        inputs.query_points(), NUM_RELATED_ARTICLES
    )
    return candidates.withColumnRenamed("id", "query_id")


KEY_ORDER_RECALL_SQL = f"""
WITH approximate AS (
    SELECT * FROM ({KEY_NEIGHBORS_SQL})
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) <= 5
)
SELECT query_id, count(truth.distance + approximate.distance)::INTEGER AS shared_count,
    shared_count / count(truth.distance) AS recall,
    max(truth.distance) AS exact_distance, max(approximate.distance) AS approx_distance
FROM ({EXACT_NEIGHBORS_SQL}) AS truth FULL JOIN approximate USING (query_id, neighbor_id)
GROUP BY query_id
"""


def zorder_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the per-query recall of a single Z-order curve against exact search."""
    inputs = InputCatalog(spark, folder)
    archive = checkpoint(inputs.archive_points().drop("theta"))
    queries = inputs.query_points()
    sorted_neighbors = F.sort_array(F.collect_list(F.struct("distance", "neighbor_id")))
    approx_neighbors = (
        find_key_neighbors(queries, archive, NUM_RELATED_ARTICLES)
        .groupBy("id")
        .agg(F.slice(sorted_neighbors, 1, NUM_RELATED_ARTICLES).alias("neighbors"))
    )
    exact_neighbors = exact_index(archive, NUM_RELATED_ARTICLES).search(queries)
    return measure_recall(exact_neighbors, approx_neighbors).withColumnRenamed(
        "id", "query_id"
    )


def knn_join_zorder(spark: SparkSession, folder: str) -> DataFrame:
    """Return each query's five approximate nearest neighbors in the archive, using ten shifted Z-order curves."""
    inputs = InputCatalog(spark, folder)
    index = ZOrderIndex(inputs.archive_points(), NUM_RELATED_ARTICLES)
    return explode_neighbors(index.search(inputs.query_points()), "query_id")


def knn_whole_archive_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Write five approximate nearest neighbors for each archived article, and read them back."""
    inputs = InputCatalog(spark, folder)
    table = inputs.scratch_table("related")
    write_related_articles(inputs.archive(), table, build_index=ZOrderIndex)
    return table.read()


KEY_ORDER_COUNTS_SQL = f"""
WITH {POINTS_SQL}, keyed AS (
    SELECT *, array_to_string(list_transform(range(360), lambda i:
        ((vector[i % 20 + 1]::BIGINT + 61803 * j * (i % 20 + 1) % 100000) >> (17 - i // 20)) & 1
    ), '') AS z_key
    FROM (SELECT id, vector, 1 AS is_stored FROM stored UNION ALL SELECT query_id, vector, 0 FROM asking),
        range(10) AS orders (j)
), placed AS (
    SELECT *, sum(is_stored) OVER (PARTITION BY j ORDER BY z_key, is_stored, id) - is_stored AS smaller
    FROM keyed
), windows AS (
    SELECT id, vector, j,
        greatest(least(smaller - 5, (SELECT count(*) FROM stored) - 10), 0) + unnest(range(10)) AS smaller
    FROM placed WHERE is_stored = 0
), candidates AS (
    SELECT a.id AS query_id, b.id AS neighbor_id, {DISTANCE_SQL} AS distance, min(j) AS first_order
    FROM windows AS a JOIN placed AS b USING (j, smaller)
    WHERE is_stored = 1
    GROUP BY ALL
), truth AS (
    SELECT query_id, max(distance) AS farthest, sum(distance) AS total FROM ({EXACT_NEIGHBORS_SQL}) GROUP BY ALL
), trials AS (
    SELECT *, row_number() OVER (PARTITION BY order_count, query_id ORDER BY distance, neighbor_id) <= 5 AS taken
    FROM candidates JOIN truth USING (query_id) JOIN range(1, 11) AS counts (order_count) ON first_order < order_count
)
SELECT order_count::INTEGER AS order_count, count(*) AS candidate_count,
    avg((distance <= farthest)::INTEGER) FILTER (taken) AS recall,
    sum(distance) FILTER (taken) / (SELECT nullif(sum(total), 0) FROM truth) AS distance_ratio
FROM trials
GROUP BY order_count
"""


def choose_key_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Report candidate count, recall and distance ratio for 1 to 10 Z-order curves, to tune how many to use."""
    inputs = InputCatalog(spark, folder)
    archive = checkpoint(inputs.archive_points().drop("theta"))
    queries = inputs.query_points()
    index = ZOrderIndex(archive, NUM_RELATED_ARTICLES)
    baseline_index = exact_index(archive, NUM_RELATED_ARTICLES)
    return compare_order_counts(
        baseline_index.search(queries), index.candidates(queries), index.orders, index.k
    )


def _build_key_index(inputs: InputCatalog) -> KeyIndex:
    index = KeyIndex(inputs.spark, create_scratch_folder(inputs.spark, "key-index"))
    index.write(inputs.archive_points())
    return index
