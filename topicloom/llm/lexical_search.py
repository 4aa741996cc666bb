"""Top-k document retrieval for a set of queries, using integer BM25 scores and exact ball-tree search."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint, share
from topicloom.kernels.arrays import chunk_by_size, list_lengths, run_ids, to_lists
from topicloom.llm.documents import limit_text_batches
from topicloom.llm.kernels.ball_tree import BallTree, TopKScores, Query, SparseVectors
from topicloom.llm.kernels.texts import (
    to_string_array,
    batch_by_bytes,
    from_bytes,
    to_bytes,
)
from topicloom.operators.ranking import with_stored_row_index

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_TERM_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_BATCH_BYTES = 2 << 20

_SHARD_SCHEMA = (
    "documents long, words long, terms array<int>, holders array<long>, "
    "doc_ids array<long>, sizes binary, lengths binary, axes binary, counts binary"
)
_PACKED_COLUMNS = ("sizes", "lengths", "axes", "counts")
_HITS_SCHEMA = pa.schema(
    {"query": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)


class _TermCounts(NamedTuple):
    """Ids, total term counts and term-frequency vectors of the texts that contain a query term."""

    ids: pa.Array
    sizes: np.ndarray
    vectors: SparseVectors


class _RelevanceScorer(NamedTuple):
    """BM25's IDF and TF factors. ``documents`` counts documents with any term; ``words`` is the corpus term count."""

    k1_tenths: int
    b_percent: int
    documents: int
    words: int

    def weights(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Return the integer IDF weight for each document frequency."""
        ratios = (
            (2 * self.documents + 2) / (2 * doc_freq + 1)
            for doc_freq in doc_freqs.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def vectors(self, shard: dict) -> SparseVectors:
        """Return the saturated, length-normalized term frequencies of each document in a shard."""
        sizes, lengths, term_ids, counts = (
            np.frombuffer(shard[name], np.int32).astype(np.int64)
            for name in _PACKED_COLUMNS
        )
        # Use Python integers because document length times document count can overflow 64 bits.
        relative_sizes = [
            self.b_percent * size * self.documents // self.words
            for size in sizes.tolist()
        ]
        norms = 100 - self.b_percent + np.repeat(relative_sizes, lengths)
        return SparseVectors(
            lengths,
            term_ids,
            10**9 * counts // (1000 * counts + self.k1_tenths * norms),
        )


@dataclass(frozen=True)
class LexicalSearch:
    """Exact BM25 search for the ``top`` highest-scoring documents per query.

    Terms are runs of ASCII letters, digits and any non-ASCII characters; only A-Z are lowercased. Given
    ``N`` documents with at least one term and ``L`` terms in total, a term with document frequency ``df`` has
    weight ``floor(1000 * ln((2N + 2) / (2df + 1)))``. With term frequency ``tf`` in a document of ``n`` terms,
    it contributes that weight times ``10**9 * tf // (1000 * tf + k1_tenths * m)``, where ``m`` is
    ``100 - b_percent + b_percent * n * N // L``. The score is the sum over the query's distinct terms.

    A score is therefore an inner product. Documents are never shuffled: each task indexes its partition in
    ball trees of about ``shard_entries`` entries and emits only its local top-k per query. Queries are
    broadcast in blocks of about ``block_bytes`` of text, and each block requires one scan of the documents.
    The leaf, shard and block sizes do not affect the result.
    """

    top: int = 10
    k1_tenths: int = 8
    b_percent: int = 90
    leaf_size: int = 128
    shard_entries: int = 1 << 20
    block_bytes: int = 8 << 20

    def __post_init__(self):
        if (
            min(self.top, self.leaf_size) < 1
            or self.k1_tenths < 0
            or not 0 <= self.b_percent <= 100
        ):
            raise ValueError(
                f"top and leaf_size must be positive, k1_tenths not negative, b_percent 0 to 100: {self}"
            )

    def rank(self, documents: DataFrame, queries: DataFrame) -> DataFrame:
        """Return ``(item_id, rank, doc_id, score)`` for ``(item_id, text)`` queries. Other columns are ignored.

        Only positive scores are returned, so a query may have fewer than ``top`` rows, or none. Ties are broken
        by ascending ``doc_id``, nulls last. Null and empty texts have no terms. Duplicate rows in ``documents``
        count as separate documents. Queries are deduplicated on id and text; distinct queries with the same id
        or a null id are each ranked from 1. If either input is empty, the result is empty. Long texts are
        processed in full, using memory linear in their length.
        """
        limit_text_batches(documents.sparkSession)
        documents = documents.select(
            F.col("doc_id").cast("long").alias("doc_id"), "text"
        )
        queries = checkpoint(
            with_stored_row_index(
                checkpoint(queries.select("item_id", "text").distinct()), "query"
            )
        )
        hits = [self._search(documents, block) for block in self._blocks(queries)]
        rank_window = Window.partitionBy("query").orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
        ranked = reduce(DataFrame.union, hits).withColumn(
            "rank", F.row_number().over(rank_window)
        )
        top_hits = ranked.filter(F.col("rank") <= self.top).join(
            queries.select("query", "item_id"), "query"
        )
        return top_hits.select("item_id", "rank", "doc_id", "score")

    def _blocks(self, queries: DataFrame) -> Iterator[pa.Table]:
        """Lazily collect the queries to the driver in blocks of about ``block_bytes``."""
        total_bytes = (
            queries.agg(F.sum(F.octet_length("text") + 16 * self.top)).first()[0] or 0
        )
        num_blocks = total_bytes // self.block_bytes + 1
        return (
            queries.filter(F.col("query") % num_blocks == block_id).toArrow()
            for block_id in range(num_blocks)
        )

    def _search(self, documents: DataFrame, query_block: pa.Table) -> DataFrame:
        """Return each partition's top-k ``(query, doc_id, score)`` rows for one block of queries."""
        top_k = self.top
        leaf_size = self.leaf_size
        query_texts = to_string_array(query_block["text"])
        vocabulary = _terms(query_texts)[1].unique()
        shards = checkpoint(_count_terms(documents, vocabulary, self.shard_entries))
        corpus_totals = (
            total or 0
            for total in shards.agg(F.sum("documents"), F.sum("words")).first()
        )
        scorer = _RelevanceScorer(self.k1_tenths, self.b_percent, *corpus_totals)
        idf = scorer.weights(_collect_document_frequencies(shards, len(vocabulary)))
        query_tf, _ = _count_batch_terms(
            query_block["query"].combine_chunks(), query_texts, vocabulary
        )
        query_terms = zip(
            query_tf.ids.to_pylist(),
            np.split(query_tf.vectors.axes, np.cumsum(query_tf.vectors.lengths)),
        )
        queries = share(
            documents.sparkSession,
            {query_id: Query(terms, idf[terms]) for query_id, terms in query_terms},
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Keep the running top-k across trees so that later trees can be pruned from the start.
            top_scores = {query_id: TopKScores(top_k) for query_id in queries.value}
            for shard in (
                shard
                for batch in batches
                for shard in batch.to_pylist()
                if shard["doc_ids"]
            ):
                labels = [(doc_id is None, doc_id or 0) for doc_id in shard["doc_ids"]]
                tree = BallTree(scorer.vectors(shard), labels, leaf_size)
                for query_id, query in queries.value.items():
                    tree.search(query, top_scores[query_id])
            hits = [
                {
                    "query": query_id,
                    "doc_id": None if is_null_id else doc_id,
                    "score": score,
                }
                for query_id, query_scores in top_scores.items()
                for score, (is_null_id, doc_id) in query_scores.ranked()
            ]
            yield pa.RecordBatch.from_pylist(hits, _HITS_SCHEMA)

        return shards.drop("terms", "holders").mapInArrow(
            search_partition, "query long, doc_id long, score long"
        )


def _terms(texts: pa.LargeStringArray) -> tuple[np.ndarray, pa.Array]:
    """Tokenize the texts and return parallel arrays of source row indices and terms, in text order."""
    data, offsets = to_bytes(texts)
    tokens = pc.split_pattern(
        from_bytes(data.tobytes().translate(_TERM_BYTES), offsets), " "
    )
    is_term = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return run_ids(list_lengths(tokens))[is_term], tokens.flatten().filter(is_term)


def _count_batch_terms(
    ids: pa.Array, texts: pa.LargeStringArray, vocabulary: pa.Array
) -> tuple[_TermCounts, np.ndarray]:
    """Return term frequencies for the texts that contain a vocabulary term, and every text's total term count."""
    row_indices, terms = _terms(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    pairs, counts = np.unique(
        (row_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    matched, lengths = np.unique(pairs >> 32, return_counts=True)
    sizes = np.bincount(row_indices, minlength=len(texts))
    return (
        _TermCounts(
            ids.take(matched),
            sizes[matched],
            SparseVectors(lengths, pairs & 0xFFFFFFFF, counts),
        ),
        sizes,
    )


def _count_terms(
    documents: DataFrame, vocabulary: pa.Array, shard_entries: int
) -> DataFrame:
    """Return one row per shard, with partial corpus statistics and its documents' serialized term frequencies."""
    broadcast_vocabulary = share(documents.sparkSession, vocabulary)

    def build_shard(chunks: list[tuple[_TermCounts, np.ndarray]]) -> pa.RecordBatch:
        doc_lengths = np.concatenate([sizes for _, sizes in chunks])
        arrays = map(
            np.concatenate,
            zip(*((counts.sizes, *counts.vectors) for counts, _ in chunks)),
        )
        packed_columns = dict(zip(_PACKED_COLUMNS, arrays))
        terms, doc_freqs = np.unique(
            packed_columns["axes"].astype(np.int32), return_counts=True
        )
        lists = {
            "terms": terms,
            "holders": doc_freqs,
            "doc_ids": pa.concat_arrays([counts.ids for counts, _ in chunks]),
        }
        return pa.record_batch(
            {"documents": [np.count_nonzero(doc_lengths)], "words": [doc_lengths.sum()]}
            | {name: to_lists([len(values)], values) for name, values in lists.items()}
            | {
                name: [values.astype(np.int32).tobytes()]
                for name, values in packed_columns.items()
            }
        )

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks, num_entries = [], 0
        for batch in batches:
            for rows, texts in batch_by_bytes(batch["text"], _BATCH_BYTES):
                chunks.append(
                    _count_batch_terms(
                        batch["doc_id"][rows], texts, broadcast_vocabulary.value
                    )
                )
                num_entries += len(chunks[-1][0].vectors.axes) + len(texts)
                if num_entries >= shard_entries:
                    yield build_shard(chunks)
                    chunks, num_entries = [], 0
        if chunks:
            yield build_shard(chunks)

    return documents.mapInArrow(count_partition_terms, _SHARD_SCHEMA)


def _collect_document_frequencies(
    shards: DataFrame, vocabulary_size: int
) -> np.ndarray:
    """Return the document frequency of each query term, collecting at most one row per term to the driver."""
    by_term = (
        shards.select(F.inline(F.arrays_zip("terms", "holders")))
        .groupBy("terms")
        .sum("holders")
        .toArrow()
    )
    doc_freqs = np.zeros(vocabulary_size, np.int64)
    doc_freqs[by_term[0].to_numpy()] = by_term[1].to_numpy()
    return doc_freqs
