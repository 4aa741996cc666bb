"""Queries that read and validate the source tables and files."""

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators.preparation import drop_null_content
from topicloom.operators.ranking import with_row_index
from topicloom.operators.vocabulary import check_vocabulary
from topicloom.plans.inputs import TOPIC_COUNT, InputCatalog
from topicloom.sources.lines import parse_keyed_lines, parse_mixture_lines

PREVIEW_ARTICLE_COUNT = 10

ARTICLES_WITH_CONTENT_SQL = "SELECT DISTINCT * FROM articles WHERE content IS NOT NULL"

ARTICLE_PREVIEW_SQL = f"""
SELECT articleid, content FROM ({ARTICLES_WITH_CONTENT_SQL}) ORDER BY articleid LIMIT 10
"""


def article_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic preview of the first ten articles by ID with non-null content."""
    articles = drop_null_content(InputCatalog(spark, folder).read("articles")).select(
        "articleid", "content"
    )
    # Collect the IDs first so the scan can skip the content of nearly all other articles.
    id_rows = (
        articles.select("articleid")
        .distinct()
        .orderBy("articleid")
        .take(PREVIEW_ARTICLE_COUNT)
    )
    return articles.filter(
        articles.articleid.isin([row.articleid for row in id_rows])
    ).distinct()


NUMBERED_CORPUS_SQL = """
SELECT row_number() OVER (ORDER BY file_name, line_pos) - 1 AS doc_id, file_name, line_pos, line
FROM corpus_lines
"""


def number_corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive document IDs across all corpus files in input order."""
    lines = InputCatalog(spark, folder).read("corpus_lines")
    return with_row_index(lines, "doc_id", "file_name", "line_pos").select(
        "doc_id", *lines.columns
    )


STOPWORDS_SQL = r"""
SELECT DISTINCT regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
FROM stopword_lines
WHERE word <> ''
"""


def read_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the stopword file into distinct, trimmed, non-empty words."""
    return InputCatalog(spark, folder).stopwords()


STORED_VOCABULARY_SQL = r"""
SELECT DISTINCT
    regexp_extract(line, ',(\d+)\)$', 1)::INTEGER AS term_id,
    regexp_replace(line[2:], ',\d+\)$', '') AS term
FROM vocab_lines
WHERE regexp_full_match(line, '\(.+,\d+\)')
"""


def read_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored ``(term,index)`` file and validate that terms map one-to-one to IDs."""
    vocabulary = InputCatalog(spark, folder).vocabulary()
    check_vocabulary(vocabulary)
    return vocabulary


KEYED_LINES_SQL = r"""
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(line, '[+-]?\d+,[^,]+,*')
        THEN try_cast(split_part(line, ',', 1) AS BIGINT) END AS articleid
    FROM history_lines
)
SELECT file_name, line_pos, articleid IS NOT NULL AS is_valid, articleid,
    CASE WHEN articleid IS NOT NULL THEN split_part(line, ',', 2) END AS text
FROM parsed
"""


def read_keyed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the ``id,text`` lines and flag malformed records."""
    return parse_keyed_lines(InputCatalog(spark, folder).read("history_lines"))


MIXTURE_LINES_SQL = r"""
WITH fields AS (
    SELECT *,
        try_cast(regexp_extract(line, '^\(([+-]?\d+),\[[^\[\]]*\]\)$', 1) AS BIGINT) AS id,
        list_transform(
            string_split(regexp_extract(line, '\[(.*)\]', 1), ','),
            lambda x: CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(x AS DOUBLE) END
        ) AS weights
    FROM mixture_lines
), judged AS (
    SELECT *, id IS NOT NULL AND len(weights) = 20
        AND len(list_filter(weights, lambda x: x BETWEEN 0 AND 1)) = 20 AS is_valid
    FROM fields
)
SELECT file_name, line_pos, is_valid,
    CASE WHEN is_valid THEN id END AS articleid, CASE WHEN is_valid THEN weights END AS theta
FROM judged
"""


def read_mixture_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the ``(id,[weights])`` lines and flag malformed records."""
    lines = InputCatalog(spark, folder).read_spread("mixture_lines")
    return parse_mixture_lines(lines.drop("appid"), TOPIC_COUNT)
