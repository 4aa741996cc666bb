"""Quality checks for the input data, lexicon, model and search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint
from topicloom.jobs.auditing import audit_archive, evaluate_split_half_retrieval
from topicloom.operators.exact_search import exact_index
from topicloom.operators.recommendation import NUM_RELATED_ARTICLES, measure_recall
from topicloom.operators.segmentation import find_oov_words
from topicloom.operators.topics import NUM_REPORT_TERMS, compute_coherence
from topicloom.operators.zorder import ZOrderIndex
from topicloom.plans.inputs import InputCatalog
from topicloom.plans.reading import (
    KEYED_LINES_SQL,
    MIXTURE_LINES_SQL,
    read_keyed_corpus,
    read_mixture_lines,
)
from topicloom.plans.terms import CORPUS_TOKENS_SQL
from topicloom.plans.topics import TOP_TERMS_SQL

MALFORMED_LINES_SQL = f"""
SELECT kind, file_name, count(*) AS line_count, count(*) FILTER (NOT is_valid) AS malformed_count,
    min(line_pos) FILTER (NOT is_valid) AS first_malformed_pos
FROM (
    SELECT 'keyed_corpus' AS kind, file_name, line_pos, is_valid FROM ({KEYED_LINES_SQL})
    UNION ALL
    SELECT 'mixtures', file_name, line_pos, is_valid FROM ({MIXTURE_LINES_SQL})
)
GROUP BY kind, file_name
"""


def count_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count the malformed lines that jobs skip in each file and report the position of the first."""
    keyed_lines = read_keyed_corpus(spark, folder).withColumn(
        "kind", F.lit("keyed_corpus")
    )
    mixture_lines = read_mixture_lines(spark, folder).withColumn(
        "kind", F.lit("mixtures")
    )
    malformed_pos = F.when(~F.col("is_valid"), F.col("line_pos"))
    by_file = keyed_lines.unionByName(mixture_lines, allowMissingColumns=True).groupBy(
        "kind", "file_name"
    )
    return by_file.agg(
        F.count("*").alias("line_count"),
        F.count(malformed_pos).alias("malformed_count"),
        F.min(malformed_pos).alias("first_malformed_pos"),
    )


LEXICON_GAPS_SQL = r"""
SELECT word, count(*) AS uses
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM corpus_lines) ANTI JOIN lexicon USING (word)
WHERE regexp_full_match(word, '[\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}]{2,}')
GROUP BY word
"""


def lexicon_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find Han words in the corpus that are missing from the lexicon and get over-segmented in new articles."""
    inputs = InputCatalog(spark, folder)
    return find_oov_words(inputs.corpus(), inputs.read("lexicon"))


TOPIC_COHERENCE_SQL = f"""
{CORPUS_TOKENS_SQL}, top AS (
    SELECT topic_id, term_rank, coalesce(list(DISTINCT doc_id) FILTER (doc_id IS NOT NULL), []) AS docs
    FROM ({TOP_TERMS_SQL}) LEFT JOIN tokens USING (term)
    WHERE term_rank <= 10
    GROUP BY topic_id, term_rank
)
SELECT a.topic_id,
    avg(ln((len(list_intersect(a.docs, b.docs)) + 1) / nullif(len(a.docs), 0))) AS coherence
FROM top AS a JOIN top AS b ON a.topic_id = b.topic_id AND a.term_rank < b.term_rank
GROUP BY a.topic_id
"""


def topic_coherence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stored topic's coherence from the co-occurrence of its top terms in the current corpus."""
    inputs = InputCatalog(spark, folder)
    return compute_coherence(inputs.model(), inputs.corpus(), NUM_REPORT_TERMS)


def evaluate_approximate_search_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Measure per-query recall of approximate search (ten shifted Z-order curves) against exact search."""
    inputs = InputCatalog(spark, folder)
    archive = checkpoint(inputs.archive_points().drop("theta"))
    queries = inputs.query_points()
    exact = exact_index(archive, NUM_RELATED_ARTICLES).search(queries)
    approximate = ZOrderIndex(archive, NUM_RELATED_ARTICLES).search(queries)
    return measure_recall(exact, approximate).withColumnRenamed("id", "query_id")


def audit_index(spark: SparkSession, folder: str) -> DataFrame:
    """Report stored mixtures that are missing, orphaned, or stale relative to their article and the model."""
    inputs = InputCatalog(spark, folder)
    return audit_archive(
        inputs.read_spread("articles"),
        inputs.archive(),
        inputs.segmenter(),
        inputs.scorer(),
    )


def evaluate_recommender(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate whether the first half of each archived document retrieves its second half using the stored model."""
    inputs = InputCatalog(spark, folder)
    return evaluate_split_half_retrieval(inputs.history(), inputs.scorer())
