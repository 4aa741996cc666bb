"""Readers and writers for line-oriented text files, and parsers for the four line formats that jobs exchange.

Parsers take a DataFrame with a ``line`` column and never fail on a malformed line.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.once import with_column_once
from topicloom.functions.text import trim_controls
from topicloom.functions.vectors import is_mixture
from topicloom.sources.files import VersionedFolder, list_committed_paths

# Accepted line formats, e.g. "7,word word", "(word,0)" and "(7,[0.5,1.7E-4])".
_KEYED_LINE_PATTERN = r"\A([+-]?[0-9]+),([^,]++),*+\z"
_VOCABULARY_LINE_PATTERN = r"(?s)\A\((.+),([0-9]+)\)\z"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_MIXTURE_LINE_PATTERN = (
    rf"\A\([+-]?[0-9]+,\[{_NUMBER_PATTERN}(,{_NUMBER_PATTERN})*\]\)\z"
)

_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read UTF-8 files, folders, globs or committed job outputs as ``(file_name, line_pos, line)``.

    ``line_pos`` increases monotonically within a file, with gaps, regardless of how the file is split.
    """
    files = [file for path in paths for file in list_committed_paths(spark, str(path))]
    # Every split except a file's last gets its own task and has at most one more line than bytes,
    # so doubling the byte offset keeps its line positions from overlapping those of the next split.
    return spark.read.text(files, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        (2 * F.col("_metadata.file_block_start") + _row_index_in_partition()).alias(
            "line_pos"
        ),
        F.make_valid_utf8("value").alias("line"),
    )


def read_documents(spark: SparkSession, *paths: str) -> DataFrame:
    """Read a corpus with one document per line into a ``text`` column."""
    return read_lines(spark, *paths).withColumnRenamed("line", "text")


def read_keyed_documents(spark: SparkSession, *paths: str) -> DataFrame:
    """Read ``id,text`` lines as ``articleid`` and ``text``, dropping malformed lines."""
    return filter_valid_lines(parse_keyed_lines(read_lines(spark, *paths)))


def read_stopword_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a file with one stopword per line into a ``word`` column."""
    return parse_stopwords(read_lines(spark, path))


def read_vocabulary_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a file of ``(term,id)`` lines as ``(term_id, term)`` pairs."""
    return parse_vocabulary(read_lines(spark, path))


def read_mixture_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read raw mixture lines, adding ``appid`` from the enclosing ``app-<id>`` folder (null if there is none)."""
    appid = F.regexp_extract("file_name", r".*/app-([0-9]+)/", 1).try_cast("long")
    return read_lines(spark, *paths).withColumn("appid", appid)


def write_lines(df: DataFrame, line: Column, folder: str, label: str = "") -> str:
    """Write UTF-8 text files with one line per row as the new current version of an output folder.

    Returns that version's path, a plain folder that any tool can read.
    """
    # Readers strip a file's leading byte order mark, so prepend another if the first line starts with one.
    needs_extra_bom = (_row_index_in_partition() == 0) & F.col("line").startswith(
        _BYTE_ORDER_MARK
    )
    lines = df.select(line.alias("line"))
    lines = lines.select(
        F.when(needs_extra_bom, F.concat(F.lit(_BYTE_ORDER_MARK), "line")).otherwise(
            F.col("line")
        )
    )
    with VersionedFolder(df.sparkSession, folder).new_version(label=label) as path:
        lines.write.mode("append").option("maxRecordsPerFile", 0).text(path)
    return path


def parse_stopwords(lines: DataFrame) -> DataFrame:
    """Return the distinct, trimmed, non-empty lines as a ``word`` column."""
    words = lines.select(trim_controls(F.col("line")).alias("word"))
    return words.filter(F.col("word") != "").distinct()


def parse_vocabulary(lines: DataFrame) -> DataFrame:
    """Parse distinct ``(term_id, term)`` pairs, splitting on the last comma so terms may contain commas."""
    pairs = lines.filter(F.col("line").rlike(_VOCABULARY_LINE_PATTERN)).select(
        F.regexp_extract("line", _VOCABULARY_LINE_PATTERN, 2)
        .try_cast("int")
        .alias("term_id"),
        F.regexp_extract("line", _VOCABULARY_LINE_PATTERN, 1).alias("term"),
    )
    return pairs.distinct()


def parse_keyed_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``is_valid``, ``articleid`` and ``text``. The last two are null for malformed lines."""
    text = F.regexp_extract("line", _KEYED_LINE_PATTERN, 2)
    key = F.substring_index("line", ",", 1)
    return _with_validity_flag(
        with_column_once(lines, "text", text), key, "text", F.col("text") != ""
    )


def parse_mixture_lines(lines: DataFrame, topic_count: int) -> DataFrame:
    """Parse ``line`` into ``is_valid``, ``articleid`` and ``theta``. The last two are null for malformed lines."""
    theta = F.arrow_udf(_parse_mixture_weights, "array<double>")("line")
    key = F.substr(F.substring_index("line", ",", 1), F.lit(2))
    is_well_formed = is_mixture(F.col("theta"), topic_count)
    return _with_validity_flag(
        with_column_once(lines, "theta", theta), key, "theta", is_well_formed
    )


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Drop the lines that a parser flagged as malformed."""
    return parsed_df.filter("is_valid").drop("is_valid")


def _row_index_in_partition() -> Column:
    return F.monotonically_increasing_id() % (1 << 33)


def _parse_mixture_weights(lines: pa.Array) -> pa.Array:
    """Parse the weights of well-formed mixture lines. Arrow parses long decimals much faster than the JVM."""
    lines = pc.if_else(
        pc.match_substring_regex(lines, _MIXTURE_LINE_PATTERN), lines, None
    )
    raw_weights = pc.ascii_rtrim(
        pc.list_element(pc.split_pattern(lines, "[", max_splits=1), 1), "])"
    )
    return pc.split_pattern(raw_weights, ",").cast(pa.list_(pa.float64()))


def _with_validity_flag(
    lines: DataFrame, key: Column, payload_column: str, is_well_formed: Column
) -> DataFrame:
    articleid = F.when(is_well_formed, key.try_cast("long"))
    return lines.withColumn("articleid", articleid).select(
        *[name for name in lines.columns if name not in ("line", payload_column)],
        F.col("articleid").isNotNull().alias("is_valid"),
        "articleid",
        F.when(F.col("articleid").isNotNull(), F.col(payload_column)).alias(
            payload_column
        ),
    )
