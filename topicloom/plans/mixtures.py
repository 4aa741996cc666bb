"""Queries that maintain and summarize stored and newly scored topic mixtures."""

from pyspark.sql import DataFrame, SparkSession

from topicloom.jobs.indexing import compact_mixture_lines, upsert_mixtures
from topicloom.jobs.publishing import append_mixtures, decode_mixtures
from topicloom.operators.mixtures import (
    get_top_articles_per_topic,
    get_top_topics,
    keywords_by_topic,
    compute_topic_shares,
    aggregate_topic_totals,
    rank_topics_ascending,
    with_keywords,
)
from topicloom.plans.inputs import TOPIC_COUNT, InputCatalog
from topicloom.plans.reading import MIXTURE_LINES_SQL
from topicloom.sources.buckets import BucketedTable
from topicloom.sources.files import create_scratch_folder

NUM_DOMINANT_TOPICS = 2
ARTICLES_PER_TOPIC = 10

ARCHIVE_SQL = f"""
WITH latest AS (
    SELECT articleid, appid, theta
    FROM ({MIXTURE_LINES_SQL}) JOIN mixture_lines USING (file_name, line_pos)
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY articleid ORDER BY file_name DESC, line_pos DESC) = 1
)
SELECT * FROM latest WHERE list_max(theta) > 0
"""

VALID_QUERIES_SQL = """
SELECT * FROM query_points
WHERE len(theta) = 20 AND len(list_filter(theta, lambda x: x BETWEEN 0 AND 1)) = 20
    AND list_max(theta) > 0
"""

_WEIGHTS_SQL = (
    "SELECT *, generate_subscripts(theta, 1) - 1 AS topic_id, unnest(theta) AS weight"
)

_RANKED_ARCHIVE_TOPICS_SQL = f"""
SELECT *,
    row_number() OVER (PARTITION BY articleid ORDER BY weight DESC, topic_id)::INTEGER AS topic_rank
FROM ({_WEIGHTS_SQL} FROM ({ARCHIVE_SQL}))
"""


def compact_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the mixture files into a typed table with one vector per article and return its rows."""
    inputs = InputCatalog(spark, folder)
    archive = inputs.scratch_table("archive")
    compact_mixture_lines(inputs.read_spread("mixture_lines"), TOPIC_COUNT, archive)
    return archive.read()


def publish_article_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Load the mixture files into the published topic weights table and return the decoded rows."""
    inputs = InputCatalog(spark, folder)
    table = inputs.scratch_table("article-topics")
    append_mixtures(inputs.archive(), table)
    return decode_mixtures(table.read())


MERGED_ARCHIVE_SQL = f"""
WITH archive AS ({ARCHIVE_SQL}), fresh AS (
    SELECT articleid, appid, theta FROM ({VALID_QUERIES_SQL})
    QUALIFY query_id = max(query_id) OVER (PARTITION BY articleid)
)
SELECT *, 'kept' AS outcome FROM archive ANTI JOIN fresh USING (articleid)
UNION ALL SELECT *, 'updated' FROM fresh SEMI JOIN archive USING (articleid)
UNION ALL SELECT *, 'inserted' FROM fresh ANTI JOIN archive USING (articleid)
"""


def upsert_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket the archive by ID, upsert new mixtures into affected buckets, and return each row with its outcome."""
    inputs = InputCatalog(spark, folder)
    archive = BucketedTable(spark, create_scratch_folder(spark, "archive"), "articleid")
    compact_mixture_lines(inputs.read_spread("mixture_lines"), TOPIC_COUNT, archive)
    outcomes = upsert_mixtures(inputs.read("query_points"), TOPIC_COUNT, archive)
    return (
        archive.read().join(outcomes, "articleid", "left").fillna({"outcome": "kept"})
    )


DOMINANT_TOPICS_SQL = f"""
SELECT articleid, topic_rank, topic_id, weight
FROM ({_RANKED_ARCHIVE_TOPICS_SQL})
WHERE topic_rank <= 2
"""


def dominant_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top two topics by weight for each stored article."""
    return get_top_topics(
        InputCatalog(spark, folder).archive(), "articleid", NUM_DOMINANT_TOPICS
    )


TOPIC_PROFILE_SQL = f"""
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY weight, topic_id)::INTEGER AS topic_rank,
    topic_id, weight
FROM ({_WEIGHTS_SQL} FROM ({VALID_QUERIES_SQL}))
"""


def topic_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all topics of each newly scored article by ascending weight."""
    return rank_topics_ascending(InputCatalog(spark, folder).queries(), "query_id")


TOPIC_KEYWORDS_SQL = f"""
WITH leaders AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY weight DESC, topic_id) AS place
    FROM ({_WEIGHTS_SQL} FROM ({VALID_QUERIES_SQL}))
    QUALIFY place <= 2
)
SELECT query_id, arg_min(topic_id, place) AS first_topic, arg_max(topic_id, place) AS second_topic,
    coalesce(string_agg(terms, ',' ORDER BY place, terms), '') AS keywords
FROM leaders LEFT JOIN (SELECT DISTINCT * FROM topic_keywords WHERE terms <> '') ON id = topic_id
GROUP BY query_id
"""


def topic_keyword_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each newly scored article with the published keywords of its top two topics."""
    inputs = InputCatalog(spark, folder)
    keywords = keywords_by_topic(inputs.read("topic_keywords"), TOPIC_COUNT)
    tagged = with_keywords(inputs.queries(), keywords)
    return tagged.select("query_id", "first_topic", "second_topic", "keywords")


TOPIC_SHARE_BY_APP_SQL = f"""
SELECT appid, topic_id, count(*) AS article_count,
    count(*) FILTER (topic_rank = 1) AS leading_count, avg(weight) AS mean_weight
FROM ({_RANKED_ARCHIVE_TOPICS_SQL})
GROUP BY appid, topic_id
"""


def topic_share_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """For each app and topic, compute the mean weight and count the articles where the topic ranks first."""
    return compute_topic_shares(
        aggregate_topic_totals(InputCatalog(spark, folder).archive(), "appid"),
        "article_count",
    )


TOP_ARTICLES_PER_TOPIC_SQL = f"""
SELECT topic_id,
    row_number() OVER (PARTITION BY topic_id ORDER BY weight DESC, articleid)::INTEGER
        AS article_rank,
    articleid, weight
FROM ({_WEIGHTS_SQL} FROM ({ARCHIVE_SQL}))
QUALIFY article_rank <= 10
"""


def top_articles_per_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten stored articles by weight for each topic."""
    return get_top_articles_per_topic(
        InputCatalog(spark, folder).archive(), ARTICLES_PER_TOPIC
    )
