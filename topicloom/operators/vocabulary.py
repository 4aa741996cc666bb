"""Build, validate and compare vocabularies."""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint
from topicloom.kernels.terms import FrequentTerms
from topicloom.operators.ranking import most_frequent, with_stored_row_index
from topicloom.operators.terms import Tokenizer

DEFAULT_VOCABULARY_SIZE = 10_000
ALL_TERMS = -1

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def rank_terms(counts: DataFrame, max_terms: int = ALL_TERMS) -> DataFrame:
    """Assign a 0-based ``term_id`` to the ``max_terms`` most frequent terms.

    Ties are broken by code point order, so the ids do not depend on how the input is partitioned.
    """
    if max_terms == ALL_TERMS:
        top_terms = counts.orderBy(F.desc("term_count"), "term")
    else:
        top_terms = most_frequent(counts, "term", "term_count", max_terms)
    return with_stored_row_index(checkpoint(top_terms), "term_id").select(
        "term_id", "term", "term_count"
    )


def choose_vocabulary(
    counts: DataFrame, max_terms: int = DEFAULT_VOCABULARY_SIZE
) -> DataFrame:
    """Apply :func:`rank_terms` and cast the ids to the 32-bit integers used by count vectors."""
    return rank_terms(counts, max_terms).withColumn(
        "term_id", F.col("term_id").cast("int")
    )


def check_vocabulary(vocabulary: DataFrame) -> None:
    """Raise ``ValueError`` unless the terms map one-to-one to contiguous ids starting at 0."""
    size, num_ids, num_terms, min_id, max_id = vocabulary.selectExpr(
        "count(*)",
        "count(DISTINCT term_id)",
        "count(DISTINCT term)",
        "min(term_id)",
        "max(term_id)",
    ).first()
    if size and (num_ids, num_terms, min_id, max_id) != (size, size, 0, size - 1):
        raise ValueError(
            f"terms and ids must pair one to one without gaps, but {size} entries hold "
            f"{num_terms} terms and {num_ids} ids from {min_id} to {max_id}"
        )


def summarize_corpus(
    documents: DataFrame, counts: DataFrame, max_terms: int
) -> DataFrame:
    """Return one row with document and distinct term counts, plus the capped vocabulary's size and token count."""
    counts = checkpoint(counts)
    top_terms = (
        counts
        if max_terms == ALL_TERMS
        else most_frequent(counts, "term", "term_count", max_terms)
    )
    metrics = [
        documents.selectExpr("count(*) AS document_count"),
        counts.selectExpr("count(*) AS distinct_terms"),
        top_terms.selectExpr(
            "count(*) AS vocabulary_size", "sum(term_count) AS vocabulary_tokens"
        ),
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metrics)
    return combined.agg(*[F.max(name).alias(name) for name in combined.columns]).fillna(
        0
    )


def estimate_distinct_terms(tokenized: DataFrame, key: str) -> DataFrame:
    """Return exact document and token counts and an approximate distinct ``terms`` count, by ``key`` and overall.

    The grand total row has a null key. Only one small sketch per key and task is shuffled.
    """
    occurrences = tokenized.select(
        key, F.posexplode_outer("terms").alias("place", "term")
    )
    by_key = occurrences.groupBy(key).agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("document_count"),
        F.count("term").alias("token_count"),
        F.hll_sketch_agg("term", _SKETCH_BITS).alias("sketch"),
    )
    # Roll each key up into the grand total. The zero row ensures that the total exists even for empty input.
    zero_row = tokenized.sparkSession.sql(
        "SELECT 0L AS document_count, 0L AS token_count"
    )
    rollup_rows = by_key.withColumn(key, F.explode(F.array(key, F.lit(None))))
    return (
        rollup_rows.unionByName(zero_row, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            F.sum("document_count").alias("document_count"),
            F.sum("token_count").alias("token_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_terms"),
        )
    )


def estimate_term_counts(
    tokenized: DataFrame, min_terms: int, error_share: float
) -> DataFrame:
    """Estimate ``(term, term_count)`` without shuffling the long tail of rare terms.

    Each task keeps a fixed-size sketch, regardless of term cardinality. Counts are underestimated by at
    most ``error_share`` of all tokens. At least ``min_terms`` terms are retained, if that many exist.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = FrequentTerms(min_terms, error_share)
        for batch in batches:
            sketch.add(batch["terms"].flatten())
        yield from sketch.counts().to_batches()

    partial_counts = tokenized.select("terms").mapInArrow(
        count_partition, "term string, term_count long"
    )
    return partial_counts.groupBy("term").agg(F.sum("term_count").alias("term_count"))


def compare_vocabularies(
    stored: DataFrame, counts: DataFrame, max_terms: int
) -> DataFrame:
    """Report how each term's id would change if the vocabulary were rebuilt from ``counts``."""
    counts = checkpoint(counts)
    fitted = choose_vocabulary(counts, max_terms).select(
        "term", F.col("term_id").alias("fitted_id")
    )
    stored_id = F.col("stored_id")
    fitted_id = F.col("fitted_id")
    drift = (
        F.when(stored_id.isNull(), "added")
        .when(fitted_id.isNull(), "dropped")
        .when(stored_id == fitted_id, "same")
        .otherwise("moved")
    )
    return (
        stored.select("term", F.col("term_id").alias("stored_id"))
        .join(fitted, "term", "full")
        .join(counts, "term", "left")
        .fillna({"term_count": 0})
        .withColumn("drift", drift)
    )


def measure_coverage(
    articles: DataFrame, tokenizer: Tokenizer, vocabulary: DataFrame
) -> DataFrame:
    """Compute vocabulary coverage of the article ``text`` for each ``appid``."""
    articles = checkpoint(articles, "appid", "text")
    vector_sizes = tokenizer.vectorizer(vocabulary)(articles).select(
        "appid", F.size("term_ids").alias("size")
    )
    term_counts = tokenizer.count_terms(articles, "appid").join(
        vocabulary, "term", "left"
    )
    in_vocabulary = F.col("term_id").isNotNull()
    return (
        vector_sizes.unionByName(term_counts, allowMissingColumns=True)
        .groupBy("appid")
        .agg(
            F.count("size").alias("article_count"),
            F.count_if(F.col("size") == 0).alias("unscorable_count"),
            F.sum("term_count").alias("token_count"),
            F.sum(F.when(in_vocabulary, F.col("term_count"))).alias("known_tokens"),
            F.count(F.when(~in_vocabulary, F.col("term"))).alias("unknown_terms"),
        )
        .fillna(0, ["token_count", "known_tokens"])
        .withColumn("coverage", F.try_divide("known_tokens", "token_count"))
    )
