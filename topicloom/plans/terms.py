"""Queries for tokenization, term counts, vocabularies and count vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.cluster import broadcast_if_small, checkpoint
from topicloom.functions.text import TermRule
from topicloom.jobs.corpus import write_vocabulary
from topicloom.jobs.publishing import append_term_counts
from topicloom.operators.preparation import preprocess, drop_null_content
from topicloom.operators.ranking import with_row_index
from topicloom.operators.training import build_corpus
from topicloom.operators.vocabulary import (
    DEFAULT_VOCABULARY_SIZE,
    choose_vocabulary,
    compare_vocabularies,
    estimate_distinct_terms,
    estimate_term_counts,
    measure_coverage,
    rank_terms,
    summarize_corpus,
)
from topicloom.plans.inputs import InputCatalog
from topicloom.plans.reading import (
    ARTICLES_WITH_CONTENT_SQL,
    KEYED_LINES_SQL,
    NUMBERED_CORPUS_SQL,
    STOPWORDS_SQL,
    STORED_VOCABULARY_SQL,
)
from topicloom.plans.text import KEYED_CORPUS_SQL
from topicloom.sources.files import create_scratch_folder

# Approximate counts underestimate by at most this fraction of the total token count.
COUNT_RELATIVE_ERROR = 1 / 500_000

# Shared CTEs that split ``texts`` into ``tokens`` and compute the ``ranked`` term counts.
TOKENS_SQL = rf"""
pieces AS (
    SELECT * EXCLUDE (text), unnest(string_split(text, ' ')) AS piece,
        generate_subscripts(string_split(text, ' '), 1) AS place
    FROM texts
), tokens AS (
    SELECT *
    FROM (SELECT *, regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS term FROM pieces)
    WHERE length(term) > 1 AND term NOT IN ({STOPWORDS_SQL})
), ranked AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, term) - 1 AS term_id, term,
        count(*) AS term_count
    FROM tokens
    GROUP BY term
), fitted AS (
    SELECT term_id::INTEGER AS term_id, term, term_count FROM ranked WHERE term_id < 10000
)
"""

CORPUS_TOKENS_SQL = f"""
WITH texts AS (SELECT * EXCLUDE (line), line AS text FROM ({NUMBERED_CORPUS_SQL})), {TOKENS_SQL}
"""

_ARTICLE_TOKENS_SQL = f"""
WITH texts AS (
    SELECT articleid, appid, text
    FROM ({KEYED_CORPUS_SQL}) JOIN ({ARTICLES_WITH_CONTENT_SQL}) USING (articleid)
), {TOKENS_SQL}
"""

TOKENIZED_CORPUS_SQL = f"""
{CORPUS_TOKENS_SQL}
SELECT file_name, line_pos, coalesce(string_agg(term, ' ' ORDER BY place), '') AS terms,
    count(term) AS token_count
FROM texts LEFT JOIN tokens USING (file_name, line_pos)
GROUP BY file_name, line_pos
"""


def tokenize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Split each document into terms, dropping single characters and stopwords."""
    inputs = InputCatalog(spark, folder)
    tokenized = inputs.tokenizer().with_terms(inputs.corpus())
    return tokenized.withColumns(
        {
            "terms": F.array_join("terms", " "),
            "token_count": F.size("terms").cast("long"),
        }
    )


TERM_COUNTS_BY_BYTES_SQL = f"""
{CORPUS_TOKENS_SQL} SELECT term, term_count FROM ranked WHERE strlen(term) > 4
"""


def term_counts_by_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of terms longer than four UTF-8 bytes."""
    inputs = InputCatalog(spark, folder)
    return inputs.tokenizer(TermRule.BYTES).count_terms(inputs.corpus())


PUBLISHED_TERM_COUNTS_SQL = (
    f"{CORPUS_TOKENS_SQL} SELECT term AS name, term_count FROM ranked"
)


def publish_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Append the corpus term counts to a table and return its rows."""
    inputs = InputCatalog(spark, folder)
    table = inputs.scratch_table("term-counts")
    append_term_counts(inputs.corpus(), inputs.tokenizer(), table)
    return table.read()


TOP_VOCABULARY_SQL = f"{CORPUS_TOKENS_SQL} SELECT * FROM fitted"


def top_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Assign deterministic IDs to the 10,000 most frequent terms and write them to a vocabulary file."""
    inputs = InputCatalog(spark, folder)
    return write_vocabulary(
        inputs.corpus(), inputs.tokenizer(), create_scratch_folder(spark, "vocabulary")
    )


FULL_VOCABULARY_SQL = f"{CORPUS_TOKENS_SQL} SELECT * FROM ranked"


def full_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Assign IDs to all distinct corpus terms in descending order of frequency."""
    inputs = InputCatalog(spark, folder)
    return rank_terms(inputs.tokenizer().count_terms(inputs.corpus()))


def build_approx_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Select the top 10,000 terms by approximate count, for corpora with too many rare terms to count exactly."""
    inputs = InputCatalog(spark, folder)
    tokenized = inputs.tokenizer().with_terms(inputs.corpus())
    counts = estimate_term_counts(
        tokenized, DEFAULT_VOCABULARY_SIZE, COUNT_RELATIVE_ERROR
    )
    return choose_vocabulary(counts).withColumnRenamed("term_count", "estimated_count")


def approx_distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct terms per corpus file and overall, to size a vocabulary cheaply."""
    inputs = InputCatalog(spark, folder)
    return estimate_distinct_terms(
        inputs.tokenizer().with_terms(inputs.corpus()), "file_name"
    )


CORPUS_SUMMARY_SQL = f"""
{CORPUS_TOKENS_SQL}
SELECT (SELECT count(*) FROM texts) AS document_count,
    (SELECT count(*) FROM ranked) AS distinct_terms,
    count(*) AS vocabulary_size, coalesce(sum(term_count), 0)::BIGINT AS vocabulary_tokens
FROM fitted
"""


def corpus_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the training corpus's documents, distinct terms, vocabulary terms and in-vocabulary tokens."""
    inputs = InputCatalog(spark, folder)
    counts = inputs.tokenizer().count_terms(inputs.corpus())
    return summarize_corpus(
        inputs.read("corpus_lines"), counts, DEFAULT_VOCABULARY_SIZE
    )


CORPUS_VECTORS_SQL = f"""
{CORPUS_TOKENS_SQL}, vectors AS (
    SELECT doc_id, list(term_id ORDER BY term_id) AS ids, list(uses ORDER BY term_id) AS counts
    FROM (SELECT doc_id, term_id, count(*) AS uses FROM tokens JOIN fitted USING (term) GROUP BY ALL)
    GROUP BY doc_id
)
SELECT doc_id, (SELECT count(*)::INTEGER FROM fitted) AS vector_size,
    coalesce(ids, []) AS term_ids, coalesce(counts, []) AS term_counts
FROM texts LEFT JOIN vectors USING (doc_id)
"""


def build_corpus_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a vocabulary and build one sparse count vector per document ID as training input."""
    inputs = InputCatalog(spark, folder)
    corpus = build_corpus(inputs.corpus(), inputs.tokenizer())
    indexed_vectors = with_row_index(
        checkpoint(corpus.vectors), "doc_id", "file_name", "line_pos"
    )
    vector_size = F.lit(corpus.vocabulary_size).alias("vector_size")
    return indexed_vectors.select("doc_id", vector_size, "term_ids", "term_counts")


HISTORY_VECTORS_SQL = f"""
WITH texts AS (SELECT * FROM ({KEYED_LINES_SQL}) WHERE is_valid), {TOKENS_SQL}, vectors AS (
    SELECT file_name, line_pos,
        list(term_id ORDER BY term_id) AS ids, list(uses ORDER BY term_id) AS counts
    FROM (
        SELECT file_name, line_pos, term_id, count(*) AS uses
        FROM tokens JOIN ({STORED_VOCABULARY_SQL}) USING (term)
        GROUP BY ALL
    )
    GROUP BY file_name, line_pos
)
SELECT file_name, line_pos, articleid,
    coalesce(ids, []) AS term_ids, coalesce(counts, []) AS term_counts
FROM texts LEFT JOIN vectors USING (file_name, line_pos)
"""


def vectorize_fixed_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Vectorize the archived documents with the stored vocabulary so that term IDs match the model."""
    inputs = InputCatalog(spark, folder)
    return inputs.tokenizer().vectorizer(inputs.vocabulary())(inputs.history())


ARTICLE_TERM_COUNTS_SQL = f"""
{_ARTICLE_TOKENS_SQL}
SELECT articleid, term_id, term, count(*) AS term_count
FROM tokens JOIN fitted USING (term)
GROUP BY ALL
"""


def html_to_term_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Preprocess raw articles, fit a vocabulary, and return each article's in-vocabulary term counts."""
    inputs = InputCatalog(spark, folder)
    tokenizer = inputs.tokenizer()
    documents = checkpoint(_prepare_articles(inputs))
    vocabulary = choose_vocabulary(tokenizer.count_terms(documents)).drop("term_count")
    vectors = tokenizer.vectorizer(vocabulary)(documents)
    entries = F.inline(F.arrays_zip("term_ids", "term_counts")).alias(
        "term_id", "term_count"
    )
    term_counts = vectors.select("articleid", entries).join(
        broadcast_if_small(vocabulary), "term_id"
    )
    return term_counts.select("articleid", "term_id", "term", "term_count")


VOCABULARY_COVERAGE_SQL = f"""
{_ARTICLE_TOKENS_SQL}
SELECT texts.appid, count(DISTINCT articleid) AS article_count,
    article_count - count(DISTINCT articleid) FILTER (term_id IS NOT NULL) AS unscorable_count,
    count(term) AS token_count, count(term_id) AS known_tokens,
    count(DISTINCT term) FILTER (term_id IS NULL) AS unknown_terms,
    known_tokens / nullif(token_count, 0) AS coverage
FROM texts LEFT JOIN tokens USING (articleid) LEFT JOIN ({STORED_VOCABULARY_SQL}) USING (term)
GROUP BY texts.appid
"""


def vocabulary_coverage_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Report the stored vocabulary's token coverage and the number of unscorable articles per app."""
    inputs = InputCatalog(spark, folder)
    return measure_coverage(
        _prepare_articles(inputs), inputs.tokenizer(), inputs.vocabulary()
    )


VOCABULARY_DRIFT_SQL = f"""
{CORPUS_TOKENS_SQL}, paired AS (
    SELECT term, old.term_id AS stored_id, fitted.term_id AS fitted_id
    FROM ({STORED_VOCABULARY_SQL}) AS old FULL JOIN fitted USING (term)
)
SELECT term, stored_id, fitted_id, coalesce(term_count, 0) AS term_count,
    CASE WHEN stored_id IS NULL THEN 'added' WHEN fitted_id IS NULL THEN 'dropped'
        WHEN stored_id = fitted_id THEN 'same' ELSE 'moved' END AS drift
FROM paired LEFT JOIN ranked USING (term)
"""


def vocabulary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report which vocabulary terms would be added, dropped or reindexed by retraining on the current corpus."""
    inputs = InputCatalog(spark, folder)
    counts = inputs.tokenizer().count_terms(inputs.corpus())
    return compare_vocabularies(inputs.vocabulary(), counts, DEFAULT_VOCABULARY_SIZE)


def _prepare_articles(inputs: InputCatalog) -> DataFrame:
    articles = drop_null_content(inputs.read_spread("articles"))
    return preprocess(articles, inputs.segmenter()).dropDuplicates(["articleid"])
