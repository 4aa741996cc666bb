"""Near-duplicate document detection using Order MinHash and banded alignment."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.cluster import broadcast_if_small, checkpoint
from topicloom.kernels.arrays import (
    ArrowColumn,
    list_lengths,
    list_values,
    run_ids,
    to_lists,
)
from topicloom.llm import buckets
from topicloom.llm.documents import (
    digest,
    document_key,
    limit_text_batches,
    packed,
    unpack_columns,
    join_findings,
)
from topicloom.llm.kernels.alignment import are_similar, spanning_matches
from topicloom.llm.kernels.order_minhash import WordHashes, sketch
from topicloom.llm.kernels.texts import CACHE_BYTES, batch_by_bytes
from topicloom.llm.ranks import row_hash

_EDGE_SCHEMA = "a long, b long"
_PARITY_LONGS = 16

_Sketcher = Callable[[WordHashes], np.ndarray]


@dataclass(frozen=True)
class OrderMinHash:
    """Clusters documents that have nearly the same words in nearly the same order.

    Words are lowercased runs of letters and digits. In each of ``tables`` LSH tables, a text is bucketed
    by its ``minima`` lowest-hashing shingles of ``shingle_words`` words, in text order. Two texts match
    if they share a bucket in any table and their word-level edit distance is at most ``1 - similarity``
    times the longer text's length. A match is independent of all other texts. Duplicate classes are the
    connected components of the match graph.

    The defaults are tuned for the default threshold. For texts of 100 words or more, recall exceeds 90% with
    scattered edits to a fifth of the words, and approaches 100% with edits to at most a seventh.
    Texts under about 20 words have so few shingles that editing a tenth can cause a false negative.

    Each task compares two blocks of about ``block_rows`` texts at a time. Block size does not affect the result.
    Texts are processed in full. Alignment time is proportional to text length times edit distance.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    minima: int = 2
    tables: int = 96
    block_rows: int = 512

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id`` (the lowest id in the class), ``class_size`` and ``kept`` for every row.

        The document with the lowest id in each class is kept. Null ids sort last, and ties on id are
        broken by a hash of the text. Rows with the same id and text are treated as one document and get
        the same result. Null text is treated as empty, and a text without words matches only exact duplicates.
        Other columns are ignored, and empty input gives empty output.
        """
        classes = self._classes(_select_keyed_text(documents))
        return (
            documents.select(document_key().alias("document"))
            .join(classes, "document")
            .select(
                "document.doc_id",
                F.col("keeper.doc_id").alias("class_id"),
                "class_size",
                (F.col("document") == F.col("keeper")).alias("kept"),
            )
        )

    def deduplicate(
        self, documents: DataFrame, originals: DataFrame | None = None
    ) -> DataFrame:
        """Return exactly one unchanged row for each of the :meth:`classes`, even if that row has exact duplicates.

        Line deduplication can reduce a near-duplicate to a fragment that no longer matches anything. ``originals``
        holds the documents from before that step. A text that has shrunk too much to match the original with its
        id is compared in both versions, and is dropped if either shares a class with an earlier document.
        """
        versions = _select_keyed_text(documents)
        if originals is not None:
            versions = versions.union(
                _get_original_texts(documents, originals, self.similarity)
            )
        classes = self._classes(versions).filter(F.col("class_size") > 1)
        flags = classes.groupBy("document").agg(
            F.bool_and(F.col("document") == F.col("keeper")), F.max("rows") > 1
        )
        flags = checkpoint(flags.toDF("document", "stays", "repeats"))
        unique_df = join_findings(
            documents,
            flags.filter("repeats OR NOT stays").select("document"),
            "left_anti",
        )
        deduplicated_df = (
            packed(documents, document=document_key(), tie=row_hash(documents))
            .join(
                broadcast_if_small(
                    flags.filter("repeats AND stays").select("document")
                ),
                "document",
            )
            .groupBy("document")
            .agg(F.min_by("row", "tie").alias("row"))
        )
        return unpack_columns(
            unique_df.select("row").union(deduplicated_df.select("row"))
        )

    def _classes(self, versions: DataFrame) -> DataFrame:
        """Return the ``rows`` count, canonical document (``keeper``) and ``class_size`` per ``document`` and text."""
        limit_text_batches(versions.sparkSession)
        versions = versions.withColumn("digest", digest(F.coalesce("text", F.lit(""))))
        # Collapse identical texts into a single graph node.
        nodes = (
            versions.withColumn("sketch", _compute_sketches("text", self._sketcher))
            .groupBy("digest")
            .agg(
                F.min("document").alias("document"),
                F.count("*").alias("rows"),
                F.first("sketch").alias("sketch"),
            )
        )
        nodes = checkpoint(nodes.withColumn("node", F.monotonically_increasing_id()))
        node_components = nodes.drop("sketch").join(
            self._components(versions, nodes), "node", "left"
        )
        nodes = checkpoint(
            node_components.withColumn("component", F.coalesce("component", "node"))
        )
        classes = nodes.groupBy("component").agg(
            F.min("document").alias("keeper"), F.sum("rows").alias("class_size")
        )
        class_by_digest = nodes.join(checkpoint(classes), "component").select(
            "digest", "keeper", "class_size"
        )
        return (
            versions.groupBy("document", "digest")
            .agg(F.count("*").alias("rows"))
            .join(class_by_digest, "digest")
        )

    def _components(self, versions: DataFrame, nodes: DataFrame) -> DataFrame:
        entries = nodes.select(
            F.col("node").alias("tag"),
            "sketch.length",
            F.explode("sketch.buckets").alias("bucket"),
        )
        pairs = buckets.build_star_pairs(
            entries,
            entries.filter(buckets.is_in_skew_sample(F.xxhash64("tag"))),
            self.similarity,
        )
        candidates = nodes.join(
            buckets.get_paired_tags(pairs).toDF("node"), "node"
        ).select("document", "digest", "node")
        texts = versions.join(broadcast_if_small(candidates), ["document", "digest"])
        texts = texts.select("node", _hash_words("text").alias("words")).dropDuplicates(
            ["node"]
        )
        texts = checkpoint(texts.withColumn("tag", F.col("node")))
        filter_pairs = partial(_filter_similar_pairs, similarity=self.similarity)
        find_edges = partial(
            _find_spanning_edges, similarity=self.similarity, sketcher=self._sketcher
        )
        linker = buckets.SimilarityLinker(
            texts,
            self.similarity,
            _PARITY_LONGS,
            self.block_rows,
            filter_pairs,
            find_edges,
        )
        return linker.components(pairs)

    @property
    def _sketcher(self) -> _Sketcher:
        return partial(
            sketch, width=self.shingle_words, minima=self.minima, tables=self.tables
        )


def _select_keyed_text(documents: DataFrame) -> DataFrame:
    return documents.select(document_key().alias("document"), "text")


def _get_original_texts(
    documents: DataFrame, originals: DataFrame, similarity: float
) -> DataFrame:
    """Return the original ``text`` of each ``document`` that was substantially shortened by line removal.

    A document qualifies if its lines are a subset of the original's and its byte length is less than
    ``similarity`` times the original's.
    """
    fingerprint = F.transform(
        F.split("text", "\n"), lambda line: F.xxhash64(line)
    ), F.octet_length("text")
    current_df, original_df = (
        df.select("doc_id", document_key(), *fingerprint).distinct()
        for df in (documents, originals)
    )
    current_df = current_df.toDF("doc_id", "abridged", "kept_lines", "kept_bytes")
    pairs = current_df.join(
        original_df.toDF("doc_id", "document", "lines", "bytes"), "doc_id"
    )
    is_subset = F.size(F.array_except("kept_lines", "lines")) == 0
    shortened_df = pairs.filter(
        (F.col("kept_bytes") < similarity * F.col("bytes")) & is_subset
    )
    matched_df = join_findings(
        originals.select("doc_id", "text"),
        shortened_df.select("document", "abridged"),
        "inner",
    )
    return matched_df.select(F.col("abridged").alias("document"), "row.text")


def _compute_sketches(text_col: str, sketcher: _Sketcher) -> Column:
    """Compute each text's ``length`` in words and its LSH ``buckets``: one per table, or none if it has no words."""

    @F.arrow_udf("length long, buckets array<long>")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        chunks = []
        for _, batch in batch_by_bytes(texts, CACHE_BYTES):
            words = WordHashes.of(batch)
            has_words = words.counts > 0
            signatures = sketcher(words)
            bucket_lists = to_lists(
                has_words * signatures.shape[1], signatures[has_words].ravel()
            )
            chunks.append(
                pa.StructArray.from_arrays(
                    [words.counts, bucket_lists], ["length", "buckets"]
                )
            )
        return pa.concat_arrays(chunks)

    return sketch_texts(text_col)


def _hash_words(text_col: str) -> Column:
    @F.arrow_udf("array<int>")
    def compute_word_hashes(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_lists(*WordHashes.of(batch))
                for _, batch in batch_by_bytes(texts, CACHE_BYTES)
            ]
        )

    return compute_word_hashes(text_col)


def _to_word_sequences(words: ArrowColumn) -> list[np.ndarray]:
    return np.split(list_values(words), np.cumsum(list_lengths(words)))[:-1]


def _filter_similar_pairs(pairs: DataFrame, similarity: float) -> DataFrame:
    """Return the pairs ``(a, b)`` whose word sequences, ``of_a`` and ``of_b``, meet the similarity threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = zip(
                _to_word_sequences(batch["of_a"]), _to_word_sequences(batch["of_b"])
            )
            matches = [
                are_similar(words_a, words_b, similarity)
                for words_a, words_b in sequences
            ]
            yield batch.select(["a", "b"]).filter(pa.array(matches, pa.bool_()))

    return pairs.mapInArrow(verify_pairs, _EDGE_SCHEMA)


def _find_spanning_edges(
    tiles: DataFrame, similarity: float, sketcher: _Sketcher
) -> DataFrame:
    """Return edges between components that span the match graph of each tile."""

    # Require a direct bucket collision: if sharing a pivot were enough, a match would depend on a third text.
    def has_common_bucket(words_a: np.ndarray, words_b: np.ndarray) -> bool:
        sig_a, sig_b = sketcher(
            WordHashes(
                np.array([len(words_a), len(words_b)]),
                np.concatenate([words_a, words_b]),
            )
        )
        return bool((sig_a == sig_b).any())

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        group_id, left_block, right_block = (
            tile[name][0].as_py() for name in ("crowd", "left", "right")
        )
        block_ids = tile["block"].to_numpy()
        components = tile["component"].to_numpy()
        group_ids, member_rows = list_values(tile["crowds"]), run_ids(
            list_lengths(tile["crowds"])
        )
        lower_group_ids, member_rows = (
            group_ids[group_ids < group_id],
            member_rows[group_ids < group_id],
        )

        def get_candidate_rows(row: int) -> np.ndarray:
            is_candidate = (block_ids == right_block) & (
                (left_block < right_block) | (np.arange(len(tile)) > row)
            )
            is_candidate[
                member_rows[
                    np.isin(lower_group_ids, lower_group_ids[member_rows == row])
                ]
            ] = False
            return np.flatnonzero(is_candidate)

        candidates = (
            (row, get_candidate_rows(row))
            for row in np.flatnonzero(block_ids == left_block)
        )
        edges = spanning_matches(
            _to_word_sequences(tile["words"]),
            components,
            candidates,
            similarity,
            has_common_bucket,
        )
        return pa.table(dict(zip("ab", components[edges.T])))

    return (
        tiles.drop("summary")
        .groupBy(*buckets.TILE_KEY_COLUMNS)
        .applyInArrow(find_tile_edges, _EDGE_SCHEMA)
    )
