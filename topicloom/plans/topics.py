"""Queries that describe and publish the stored model's topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.jobs.publishing import publish_topics, write_report
from topicloom.operators.ranking import with_row_index
from topicloom.operators.topics import (
    NUM_PUBLISHED_TERMS,
    find_nearest_topics,
    top_terms,
)
from topicloom.plans.inputs import InputCatalog
from topicloom.plans.reading import STORED_VOCABULARY_SQL
from topicloom.sources.files import create_scratch_folder
from topicloom.sources.lines import read_lines

NEAREST_TOPIC_COUNT = 5

_TERM_WEIGHTS_SQL = """
SELECT topic_id, (generate_subscripts(weights, 1) - 1)::INTEGER AS term_id,
    unnest(weights) / total AS weight
FROM (SELECT *, list_sum(weights) AS total FROM model_topics)
"""

TOP_TERMS_SQL = f"""
SELECT topic_id,
    row_number() OVER (PARTITION BY topic_id ORDER BY weight DESC, term_id)::INTEGER AS term_rank,
    term_id, term, weight
FROM ({_TERM_WEIGHTS_SQL}) JOIN ({STORED_VOCABULARY_SQL}) USING (term_id)
QUALIFY term_rank <= 20
"""


def describe_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 terms of each topic with their probabilities."""
    return top_terms(InputCatalog(spark, folder).model(), NUM_PUBLISHED_TERMS)


TOPIC_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY topic_id, term_rank)::INTEGER AS line_no, label, weight
FROM (
    SELECT topic_id, term_rank, term AS label, weight FROM ({TOP_TERMS_SQL}) WHERE term_rank <= 10
    UNION ALL
    SELECT topic_id, 0, 'TOPIC ' || topic_id, NULL FROM model_topics
)
"""


def write_topic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the human-readable topic report without retraining, and read its lines back."""
    report_folder = create_scratch_folder(spark, "report")
    write_report(InputCatalog(spark, folder).model(), report_folder)
    fields = F.split("line", r"\t(?=[^\t]*\z)")
    return with_row_index(read_lines(spark, report_folder), "place", "line_pos").select(
        (F.col("place") + 1).cast("int").alias("line_no"),
        fields[0].alias("label"),
        F.get(fields, 1).cast("double").alias("weight"),
    )


def publish_topic_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each topic's weighted terms and keywords, and return both tables joined on topic id."""
    inputs = InputCatalog(spark, folder)
    terms_table = inputs.scratch_table("topic-terms")
    keywords_table = inputs.scratch_table("topic-keywords")
    publish_topics(inputs.model(), terms_table, keywords_table)
    joined = terms_table.read().join(
        keywords_table.read().withColumnRenamed("terms", "keywords"), "id"
    )
    return joined.select("id", "terms", "keywords", "memo")


NEAREST_TOPICS_SQL = f"""
WITH shares AS ({_TERM_WEIGHTS_SQL}), distances AS (
    SELECT a.topic_id, b.topic_id AS neighbor_topic_id,
        sqrt(sum((a.weight - b.weight) ** 2)) AS distance
    FROM shares AS a JOIN shares AS b ON a.term_id = b.term_id AND a.topic_id <> b.topic_id
    GROUP BY ALL
)
SELECT topic_id,
    row_number() OVER (PARTITION BY topic_id ORDER BY distance, neighbor_topic_id)::INTEGER
        AS neighbor_rank,
    neighbor_topic_id, distance
FROM distances
QUALIFY neighbor_rank <= 5
"""


def nearest_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each topic's five nearest neighbors, to help identify overlapping topics."""
    return find_nearest_topics(
        InputCatalog(spark, folder).read("model_topics"), NEAREST_TOPIC_COUNT
    )
