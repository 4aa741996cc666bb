"""Corpus preparation pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages except the
last preserve the input columns. Empty input produces empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.decontamination import SpacedSeedMatcher
from topicloom.llm.documents import packed, unpack_columns
from topicloom.llm.fuzzy_lines import drop_repeated_lines
from topicloom.llm.language import fit_language_model, filter_by_language_score
from topicloom.llm.near_duplicates import OrderMinHash
from topicloom.llm.packing import pack_large_rows
from topicloom.llm.queries import END_ID, PACKING_TOKENIZER, SEQUENCE_TOKENS, read_table
from topicloom.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from topicloom.sources.files import create_scratch_folder


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no dominant language under a model fit on ``lang``.

    ``lang`` is nullable. If no rows are labeled, only texts without letters are dropped.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, recompute ``n_chars`` for modified texts, and drop texts that become blank.

    Texts that were already null or blank pass through unchanged. Duplicate rows are preserved.
    """
    packed_df = packed(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    cleaned_df = drop_repeated_lines(
        packed_df.withColumn("row", F.col("row").withField("text", F.lit("")))
    )
    is_unchanged = F.col("n_removed") == 0
    output_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        output_columns["n_chars"] = F.when(
            is_unchanged, F.col("row.n_chars")
        ).otherwise(F.length("text"))
    return unpack_columns(
        cleaned_df.filter(is_unchanged | F.col("text").rlike(r"\S")), **output_columns
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of exact and near duplicates.

    Texts that had lines removed are also compared using their original version in ``documents``, so fragments of
    near duplicates are dropped too. Null and empty texts are duplicates of each other. Null IDs sort last, and
    identical rows are reduced to one.
    """
    return OrderMinHash().deduplicate(
        docs, originals=read_table(spark, sf_dir, "documents")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a ``benchmark`` item. Null and empty texts never match."""
    return SpacedSeedMatcher().decontaminate(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into chunks of token IDs, each assigned a sequence and offset. Null text counts as empty."""
    chunks_df = tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pack_large_rows(chunks_df, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written to shared storage and read by the next."""
    scratch_dir = create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
