"""Summarize a model's topics: term weights, keywords, similarity and coherence."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint
from topicloom.functions.formats import format_comma_list, format_weighted_term
from topicloom.functions.vectors import top_k_entries
from topicloom.kernels.arrays import to_matrix
from topicloom.model import AnyModel, PartitionedModel

NUM_REPORT_TERMS = 10
NUM_PUBLISHED_TERMS = 20
NUM_KEYWORDS = 5

_TERMS_PER_BLOCK = 2048


def term_masses(model: AnyModel) -> DataFrame:
    """Return ``(term_id, term, topic_masses)``: each term's unnormalized weights, ordered by topic id."""
    if isinstance(model, PartitionedModel):
        return model.terms
    entries = model.topics.select(
        "topic_id", F.posexplode("weights").alias("term_id", "mass")
    )
    masses = F.sort_array(F.collect_list(F.struct("topic_id", "mass")))["mass"]
    return model.vocabulary.join(
        entries.groupBy("term_id").agg(masses.alias("topic_masses")), "term_id"
    )


def term_weights(model: AnyModel) -> DataFrame:
    """Return ``(topic_id, term_id, term, weight)``: the probability of every term in every topic."""
    if isinstance(model, PartitionedModel):
        return _partitioned_term_weights(model).drop("mass")
    entries = _with_total_weight(model.topics).select(
        "topic_id", "total", F.posexplode("weights").alias("term_id", "weight")
    )
    return _join_terms_and_normalize(entries, model.vocabulary).select(
        "topic_id", "term_id", "term", "weight"
    )


def top_terms(model: AnyModel, num_terms: int) -> DataFrame:
    """Return the ``num_terms`` highest :func:`term_weights` per topic, with a 1-based ``term_rank``.

    Ties are broken by ascending term id.
    """
    if isinstance(model, PartitionedModel):
        # Spark also applies this limit before the shuffle, so the low-cardinality window key is not a bottleneck.
        rank = F.row_number().over(
            Window.partitionBy("topic_id").orderBy(F.desc("mass"), "term_id")
        )
        top_n = (
            _partitioned_term_weights(model)
            .withColumn("term_rank", rank)
            .filter(F.col("term_rank") <= num_terms)
        )
        return top_n.select("topic_id", "term_rank", "term_id", "term", "weight")
    ranked = _with_total_weight(model.topics).select(
        "topic_id",
        "total",
        F.posexplode(top_k_entries(F.col("weights"), num_terms)).alias("rank", "entry"),
    )
    entries = ranked.withColumns(
        {
            "term_rank": F.col("rank") + 1,
            "term_id": F.col("entry.place"),
            "weight": F.col("entry.weight"),
        }
    )
    normalized = _join_terms_and_normalize(entries, model.vocabulary)
    return normalized.select("topic_id", "term_rank", "term_id", "term", "weight")


def format_weighted_term_lists(
    terms: DataFrame, num_terms: int = NUM_PUBLISHED_TERMS
) -> DataFrame:
    """Format :func:`top_terms` output as ``(id, terms, memo)``, with ``terms`` as ``(word,weight),...``."""
    term_lists = _concat_ranked_terms(
        terms, num_terms, format_weighted_term(F.col("term"), F.col("weight"))
    )
    return term_lists.withColumn("memo", F.lit(None).cast("string"))


def format_keyword_lists(terms: DataFrame, num_terms: int = NUM_KEYWORDS) -> DataFrame:
    """Format :func:`top_terms` output as ``(id, terms)``, with ``terms`` as ``word,word,...``."""
    return _concat_ranked_terms(terms, num_terms, F.col("term"))


def format_report_lines(terms: DataFrame) -> DataFrame:
    """Return the report's ``line``s in order: a heading per topic, then tab-separated term and weight pairs.

    The report is a single file with only a few lines per topic, so it is sorted in one partition.
    """
    entries = terms.select(
        "topic_id", "term_rank", F.concat_ws("\t", "term", "weight").alias("line")
    )
    heading = F.format_string("TOPIC %d", "topic_id")
    lines = F.when(F.col("term_rank") == 1, F.array(heading, "line")).otherwise(
        F.array("line")
    )
    ordered = entries.repartition(1).sortWithinPartitions("topic_id", "term_rank")
    return ordered.select(F.explode(lines).alias("line"))


def find_nearest_topics(topics: DataFrame, k: int) -> DataFrame:
    """Return each topic's ``k`` nearest neighbors by Euclidean distance between term probabilities.

    Squared differences are summed one block of terms at a time, so this scales to any model size.
    """
    starts = F.sequence(F.lit(1), F.size("weights"), F.lit(_TERMS_PER_BLOCK))
    blocks = F.transform(
        starts, lambda start: F.slice("weights", start, _TERMS_PER_BLOCK)
    )
    sliced = _with_total_weight(topics).select(
        "topic_id", "total", F.posexplode(blocks).alias("block", "weights")
    )

    def compute_squared_distances(block: pa.Table) -> pa.Table:
        ids = block["topic_id"].to_numpy()
        totals = block["total"].to_numpy()
        probs = to_matrix(block["weights"]) / np.where(totals > 0, totals, 1)[:, None]
        sq_distances = np.array(
            [np.square(probs - topic_probs).sum(axis=1) for topic_probs in probs]
        )
        i, j = np.nonzero(ids[:, None] != ids)
        return pa.table(
            {
                "topic_id": ids[i],
                "neighbor_topic_id": ids[j],
                "squares": sq_distances[i, j],
            }
        )

    distance_window = Window.partitionBy("topic_id").orderBy(
        "distance", "neighbor_topic_id"
    )
    return (
        sliced.groupBy("block")
        .applyInArrow(
            compute_squared_distances,
            "topic_id bigint, neighbor_topic_id bigint, squares double",
        )
        .groupBy("topic_id", "neighbor_topic_id")
        .agg(F.sqrt(F.sum("squares")).alias("distance"))
        .withColumn("neighbor_rank", F.row_number().over(distance_window))
        .filter(F.col("neighbor_rank") <= k)
        .select("topic_id", "neighbor_rank", "neighbor_topic_id", "distance")
    )


def compute_coherence(
    model: AnyModel, documents: DataFrame, num_terms: int
) -> DataFrame:
    """Return ``(topic_id, coherence)`` over each topic's top ``num_terms`` terms (Mimno et al., 2011).

    Coherence is the mean log fraction of documents with a higher-ranked term that also contain a
    lower-ranked one, so values near 0 are best. It is null if the higher-ranked terms never occur.
    Documents are aggregated by term presence pattern, leaving at most ``2 ** num_terms`` rows per topic.
    """
    terms = checkpoint(top_terms(model, num_terms))
    ranked = terms.groupBy("topic_id").agg(
        F.sort_array(F.collect_list(F.struct("term_rank", "term_id")))
    )
    top_term_ids = F.lit(
        [
            [entry.term_id for entry in entries]
            for _, entries in sorted(ranked.collect())
        ]
    )
    presence_flags = F.transform(
        top_term_ids,
        lambda ids: F.transform(ids, lambda i: F.array_contains("term_ids", i)),
    )
    vectors = model.tokenizer.vectorizer(terms.select("term_id", "term").distinct())(
        documents
    )
    patterns = vectors.select(F.posexplode(presence_flags).alias("topic_id", "held"))

    doc_freq = F.sum(F.when(F.col("has_heavier"), F.col("count")))
    co_doc_freq = F.sum(
        F.when(F.col("has_heavier") & F.col("has_lighter"), F.col("count")).otherwise(0)
    )
    return (
        patterns.groupBy("topic_id", "held")
        .count()
        .select("*", F.posexplode("held").alias("heavier", "has_heavier"))
        .select("*", F.posexplode("held").alias("lighter", "has_lighter"))
        .filter(F.col("heavier") < F.col("lighter"))
        .groupBy("topic_id", "heavier", "lighter")
        .agg(F.log((co_doc_freq + 1) / doc_freq).alias("score"))
        .groupBy(F.col("topic_id").cast("long").alias("topic_id"))
        .agg(F.avg("score").alias("coherence"))
    )


def _with_total_weight(topics: DataFrame) -> DataFrame:
    return topics.withColumn(
        "total", F.aggregate("weights", F.lit(0.0), lambda acc, x: acc + x)
    )


def _partitioned_term_weights(model: PartitionedModel) -> DataFrame:
    entries = model.terms.select(
        "term_id", "term", F.posexplode("topic_masses").alias("place", "mass")
    )
    weight = F.coalesce(
        F.try_divide("mass", F.lit(model.totals)[F.col("place")]), F.lit(0.0)
    ).alias("weight")
    return entries.select(
        F.col("place").cast("long").alias("topic_id"), "term_id", "term", weight, "mass"
    )


def _join_terms_and_normalize(entries: DataFrame, vocabulary: DataFrame) -> DataFrame:
    missing_term_error = F.raise_error(
        "the topics use a term id that the vocabulary lacks"
    )
    return entries.join(vocabulary, "term_id", "left").withColumns(
        {
            "term": F.coalesce("term", missing_term_error),
            "weight": F.coalesce(F.try_divide("weight", "total"), F.lit(0.0)),
        }
    )


def _concat_ranked_terms(terms: DataFrame, num_terms: int, entry: Column) -> DataFrame:
    entries = F.sort_array(F.collect_list(F.struct("term_rank", entry.alias("entry"))))
    by_topic = terms.filter(F.col("term_rank") <= num_terms).groupBy(
        F.col("topic_id").alias("id")
    )
    return by_topic.agg(format_comma_list(entries["entry"]).alias("terms"))
