"""Queries that turn raw articles and pages into segmented, cleaned text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.formats import format_keyed_line
from topicloom.functions.html import NAMED_ENTITIES
from topicloom.functions.text import clean_text
from topicloom.jobs.corpus import write_keyed_corpus, write_training_corpus
from topicloom.operators.preparation import extract_text, preprocess, drop_null_content
from topicloom.operators.segmentation import (
    Segmenter,
    fit_word_model,
    pretrained_segmenter,
)
from topicloom.plans.inputs import InputCatalog
from topicloom.plans.reading import ARTICLES_WITH_CONTENT_SQL
from topicloom.sources.files import create_scratch_folder
from topicloom.sources.lines import read_lines, write_lines

_ENTITY_NAMES = " ".join(["&amp", *(f"&{name};" for name in NAMED_ENTITIES)])
_ENTITY_TEXTS = " ".join(["&", *NAMED_ENTITIES.values()]).replace("'", "''")
_ENTITY_SQL = f"string_split('{_ENTITY_TEXTS}', ' ')[list_position(string_split('{_ENTITY_NAMES}', ' '), piece)]"

# CTEs shared by the queries below. Each builds on the previous one, starting from ``raw``.
_EXTRACTED_SQL = rf"""
stripped AS (
    SELECT id, array_to_string(list_transform(
        regexp_extract_all(
            content,
            '(?is)<!--.*?(?:-->|$)'
            || '|<script(?:[\s/][^>]*)?>.*?(?:</script(?:[\s/][^>]*)?>|$)'
            || '|<style(?:[\s/][^>]*)?>.*?(?:</style(?:[\s/][^>]*)?>|$)'
            || '|<[a-z/!][^>]*>|[^<]+|<'
        ),
        lambda piece: CASE
            WHEN piece = '<' OR piece[1] <> '<' THEN piece
            WHEN regexp_matches(piece, '(?i)^</?(p|br|div|h[1-6]|ul|ol|li|table|tr|td|th'
                || '|blockquote|title|nav|article|footer)[\s/>]') THEN ' '
            ELSE '' END
    ), '') AS text
    FROM raw
), decoded AS (
    SELECT id, array_to_string(list_transform(
        regexp_extract_all(text, '&(?:#\d+;|#[xX][0-9a-fA-F]+;|[a-zA-Z0-9]+;?)?|[^&]+'),
        lambda piece: CASE
            WHEN piece ILIKE '&#x%' THEN chr(('0x' || piece[4:-2])::INTEGER)
            WHEN piece LIKE '&#%' THEN chr(piece[3:-2]::INTEGER)
            WHEN piece LIKE '&%' THEN coalesce({_ENTITY_SQL}, piece)
            ELSE piece END
    ), '') AS text
    FROM stripped
), extracted AS (
    SELECT id, trim(regexp_replace(coalesce(text, ''), '[\s\v\x{{A0}}]+', ' ', 'g'), ' ') AS text
    FROM decoded
)
"""

_SEGMENTED_SQL = r"""
runs AS (
    SELECT id, unnest(list) AS run, generate_subscripts(list, 1) AS run_no
    FROM (
        SELECT id, regexp_extract_all(text,
            '[\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}]+|[^ \x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}]+'
        ) AS list
        FROM extracted
    )
), starts AS (
    SELECT *, unnest(range(1, length(run) + 1)) AS start
    FROM runs
    WHERE regexp_matches(run, '^[\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}]')
), stretches AS (
    SELECT id, run_no, start, substring(run, start, size) AS word
    FROM starts, (SELECT length(word) AS size FROM lexicon UNION SELECT 1)
), longest AS (
    SELECT id, run_no, start, arg_max(word, length(word)) AS word
    FROM stretches
    WHERE length(word) = 1 OR word IN (SELECT word FROM lexicon)
    GROUP BY id, run_no, start
), chosen AS (
    SELECT id, run_no, 1::BIGINT AS start, coalesce(word, run) AS word
    FROM runs LEFT JOIN (SELECT * FROM longest WHERE start = 1) USING (id, run_no)
    UNION ALL
    SELECT longest.*
    FROM chosen JOIN longest ON longest.id = chosen.id AND longest.run_no = chosen.run_no
        AND longest.start = chosen.start + length(chosen.word)
), segmented AS (
    SELECT id, coalesce(string_agg(word, ' ' ORDER BY run_no, start), '') AS text,
        count(word) AS word_count
    FROM extracted LEFT JOIN chosen USING (id)
    GROUP BY id
), prepared AS (
    SELECT id,
        regexp_replace(regexp_replace(text, '[\pP\pSa-zA-Z]', '', 'g'), ' +', ' ', 'g') AS text
    FROM segmented
)
"""

_ARTICLE_STEPS_SQL = f"""
WITH RECURSIVE raw AS (SELECT articleid AS id, content FROM ({ARTICLES_WITH_CONTENT_SQL})),
{_EXTRACTED_SQL}, {_SEGMENTED_SQL}
"""

PREPARED_REQUESTS_SQL = f"""
WITH RECURSIVE raw AS (
    SELECT DISTINCT request_id AS id, articleid, content
    FROM article_requests
    WHERE content IS NOT NULL
), {_EXTRACTED_SQL}, {_SEGMENTED_SQL}
SELECT id AS request_id, articleid, text FROM prepared JOIN raw USING (id)
"""

ARTICLE_TEXT_SQL = f"{_ARTICLE_STEPS_SQL} SELECT id AS articleid, text FROM extracted"


def extract_article_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract plain text from each article, tolerating malformed HTML."""
    return _extract_article_texts(InputCatalog(spark, folder)).dropDuplicates(
        ["articleid"]
    )


ARTICLE_WORDS_SQL = f"""
{_ARTICLE_STEPS_SQL} SELECT id AS articleid, text AS words, word_count FROM segmented
"""


def segment_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Segment each article's unspaced Han text into words using the lexicon."""
    inputs = InputCatalog(spark, folder)
    return _segment_articles(inputs, inputs.segmenter())


def segment_with_pretrained_model(spark: SparkSession, folder: str) -> DataFrame:
    """Segment each article using pretrained word costs instead of the lexicon."""
    inputs = InputCatalog(spark, folder)
    return _segment_articles(
        inputs, pretrained_segmenter(inputs.read("segmenter_words"))
    )


def learn_word_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a segmenter on the training corpus and apply it to the archived texts with their spaces removed."""
    inputs = InputCatalog(spark, folder)
    segmenter = fit_word_model(inputs.corpus()).segmenter()
    unspaced = inputs.history().withColumn("unspaced", F.replace("text", F.lit(" ")))
    segmented = segmenter(unspaced.withColumn("text", F.col("unspaced")))
    return segmented.select(
        "file_name", "line_pos", "unspaced", F.col("text").alias("words")
    )


CLEANED_DOCUMENTS_SQL = r"""
WITH stripped AS (
    SELECT doc_id, regexp_replace(replace(text, chr(13) || chr(10), ''), '\pP|\pS', '', 'g') AS text
    FROM documents
)
SELECT doc_id,
    regexp_replace(regexp_replace(text, '[a-zA-Z]', '', 'g'), ' +', ' ', 'g') AS without_letters,
    regexp_replace(text, ' +', ' ', 'g') AS with_letters
FROM stripped
"""


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Strip punctuation and symbols from each document, returning variants with and without ASCII letters."""
    documents = InputCatalog(spark, folder).read_spread("documents")
    return documents.select(
        "doc_id",
        clean_text(F.col("text")).alias("without_letters"),
        clean_text(F.col("text"), keep_letters=True).alias("with_letters"),
    )


TRAINING_CORPUS_SQL = f"""
WITH RECURSIVE raw AS (
    SELECT row_number() OVER (ORDER BY content) AS id, content
    FROM train_data
    WHERE content IS NOT NULL
), {_EXTRACTED_SQL}, {_SEGMENTED_SQL}
SELECT text FROM prepared
"""


def prepare_training_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training articles as text files with one document per line, and read them back."""
    inputs = InputCatalog(spark, folder)
    output_folder = create_scratch_folder(spark, "training-corpus")
    write_training_corpus(
        inputs.read_spread("train_data"), inputs.segmenter(), output_folder
    )
    return read_lines(spark, output_folder).select(F.col("line").alias("text"))


KEYED_CORPUS_SQL = f"""
{_ARTICLE_STEPS_SQL} SELECT id AS articleid, text, id || ',' || text AS line FROM prepared
"""


def prepare_keyed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write the articles as ``id,text`` files, ready for indexing, and read them back."""
    inputs = InputCatalog(spark, folder)
    output_folder = create_scratch_folder(spark, "keyed-corpus")
    write_keyed_corpus(
        inputs.read_spread("articles"), inputs.segmenter(), output_folder
    )
    return _split_at_comma(read_lines(spark, output_folder), "articleid")


WEB_PAGE_CORPUS_SQL = rf"""
WITH raw AS (SELECT page_id AS id, html AS content FROM pages WHERE html IS NOT NULL),
{_EXTRACTED_SQL}, cleaned AS (
    SELECT id, regexp_replace(regexp_replace(text, '\pP|\pS', '', 'g'), ' +', ' ', 'g') AS text
    FROM extracted
)
SELECT id AS page_id, text, id || ',' || text AS line FROM cleaned
"""


def prepare_web_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages in space-delimited languages as ``id,text`` files, keeping letters, and read them back."""
    pages = (
        InputCatalog(spark, folder)
        .read_spread("pages")
        .withColumnRenamed("html", "content")
    )
    preprocessed = preprocess(
        drop_null_content(pages), segmenter=None, keep_letters=True
    )
    output_folder = create_scratch_folder(spark, "page-corpus")
    write_lines(
        preprocessed, format_keyed_line(F.col("page_id"), F.col("text")), output_folder
    )
    return _split_at_comma(read_lines(spark, output_folder), "page_id")


def _extract_article_texts(inputs: InputCatalog) -> DataFrame:
    return extract_text(
        drop_null_content(inputs.read_spread("articles")).select("articleid", "content")
    )


def _split_at_comma(lines: DataFrame, key: str) -> DataFrame:
    """Split newly written lines into key and text. Unlike the validating parser, this keeps empty texts."""
    fields = F.split("line", ",", 2)
    return lines.select(
        fields[0].cast("long").alias(key), fields[1].alias("text"), "line"
    )


def _segment_articles(inputs: InputCatalog, segmenter: Segmenter) -> DataFrame:
    segmented = segmenter(_extract_article_texts(inputs)).dropDuplicates(["articleid"])
    word_count = F.regexp_count("text", F.lit("[^ ]+")).cast("long")
    return segmented.select(
        "articleid", F.col("text").alias("words"), word_count.alias("word_count")
    )
