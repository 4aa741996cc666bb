"""Detect near-duplicate embeddings using one small-world graph index per shard."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.cluster import broadcast_if_small, checkpoint
from topicloom.kernels.arrays import to_matrix
from topicloom.llm import buckets
from topicloom.llm.components import connected_components
from topicloom.llm.documents import digest
from topicloom.llm.kernels.range_search import RangeSearch, brute_force_scan
from topicloom.llm.kernels.small_world import SmallWorld

_PACK_SCHEMA = (
    "dimensions int, shards int, shard int, part int, vectors binary, links binary"
)
_PACK_ENTRIES = 2 << 20


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _unit_vectors(rows: pa.Table) -> np.ndarray:
    """Return L2-normalized float64 embeddings. Scaling first avoids overflow and underflow on extreme values."""
    vectors = to_matrix(rows["embedding"]).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class SmallWorldIndex:
    """Groups ``(vec_id, embedding)`` rows into connected components, linked by cosine similarity >= ``threshold``.

    Distinct vectors are hash-partitioned into at least ``min_shards`` shards of up to about ``shard_rows``
    rows. Each shard gets a graph with ``degree`` links per node, and every vector queries every graph. For
    each graph and query batch, ``beam`` is doubled until recall against brute force reaches ``min_recall``.
    A link can be found from either endpoint. Tasks emit only enough links to span their matches, so a
    large cluster of near-duplicates is never materialized as all pairs. Links are then counted
    exactly within each component, in tiles of ``block_rows`` by ``block_rows``.

    Each graph is shuffled and loaded once. Queries are streamed to it in serialized packs of a few megabytes.
    """

    threshold: float = 0.95
    shard_rows: int = 100_000
    min_shards: int = 3
    degree: int = 16
    build_beam: int = 48
    beam: int = 16
    min_recall: float = 0.95
    block_rows: int = 2048

    def components(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audit_recall`` for each row.

        ``component_id`` is the lowest id in the component, ``n_links`` counts the other directly linked
        rows, and ``audit_recall`` is the minimum recall across all audits. Vectors that are null, empty
        or zero, or have a null or non-finite element, are never linked. Neither are vectors of different
        dimensions. Duplicate rows link to each other. A row with a null id is linked as usual, but is
        never ``kept``. Other columns are ignored, and empty input produces empty output.
        """
        node_key = F.when(_is_valid_vector(F.col("embedding")), digest("embedding"))
        rows = embeddings.select(
            F.col("vec_id").cast("long"), node_key.alias("node"), "embedding"
        )
        # Deduplicate identical vectors into a single node.
        nodes = rows.groupBy("node").agg(
            F.min("vec_id").alias("lowest_id"),
            F.count("*").alias("rows"),
            F.first("embedding").alias("embedding"),
        )
        nodes = checkpoint(nodes.filter(F.col("node").isNotNull()))

        links = checkpoint(self._search(checkpoint(self._build(nodes))))
        (recall,) = links.agg(F.min("recall")).first()
        members = checkpoint(nodes.join(connected_components(links), "node"))
        components = members.groupBy("component").agg(
            F.min("lowest_id").alias("component_id"),
            F.ceil(F.count("*") / self.block_rows).alias("blocks"),
        )
        link_counts = self._count_links(
            members.join(checkpoint(components), "component")
        )

        results = nodes.join(link_counts, "node", "left").select(
            "node",
            (F.coalesce("within_reach", "rows") - 1).alias("n_links"),
            F.coalesce("component_id", "lowest_id").alias("component_id"),
        )
        component_id = F.coalesce("component_id", "vec_id")
        return rows.join(results, "node", "left").select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
            F.lit(recall).cast("double").alias("audit_recall"),
        )

    def _build(self, nodes: DataFrame) -> DataFrame:
        """Build one graph per ``(shard, dimensions)`` and serialize its ``vectors`` and ``links`` into packs."""
        nodes = nodes.select(
            "node", "embedding", F.size("embedding").alias("dimensions")
        )
        n_shards = F.greatest(
            F.ceil(F.count("*") / self.shard_rows), F.lit(self.min_shards)
        ).cast("int")
        nodes = nodes.join(
            broadcast_if_small(
                nodes.groupBy("dimensions").agg(n_shards.alias("shards"))
            ),
            "dimensions",
        )
        nodes = nodes.withColumn("shard", F.pmod(F.hash("node"), F.col("shards")))
        degree = self.degree
        beam = self.build_beam
        pack_entries = _PACK_ENTRIES

        def build_graph(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("node")
            shard = shard.append_column(
                "links", SmallWorld.build(_unit_vectors(shard), degree, beam).to_rows()
            )
            rows_per_pack = pack_entries // shard["dimensions"][0].as_py() + 1
            parts = [
                shard.slice(start, rows_per_pack)
                for start in range(0, len(shard), rows_per_pack)
            ]
            return pa.table(
                {
                    name: shard[name][: len(parts)]
                    for name in ("dimensions", "shards", "shard")
                }
                | {"part": np.arange(len(parts), dtype=np.int32)}
                | {
                    "vectors": [
                        _serialize_arrow(part.select(["node", "embedding"]))
                        for part in parts
                    ]
                }
                | {
                    "links": [
                        _serialize_arrow(part.select(["links"])) for part in parts
                    ]
                }
            )

        return (
            _repartition_by_shard(nodes, "shard")
            .groupBy("shard", "dimensions")
            .applyInArrow(build_graph, _PACK_SCHEMA)
        )

    def _search(self, packs: DataFrame) -> DataFrame:
        """Query each graph with each pack of vectors, returning spanning links ``(a, b)`` and the search ``recall``."""
        degree = self.degree
        threshold = self.threshold
        initial_beam = self.beam
        min_recall = self.min_recall

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                batch.slice(i, 1).to_pylist()[0]
                for batch in batches
                for i in range(len(batch))
            )
            loaded_key = None
            for (*key, is_query), parts in groupby(
                rows, lambda row: (row["graph"], row["dimensions"], row["asks"])
            ):
                if not is_query:
                    stored, links = zip(
                        *(
                            (
                                _deserialize_arrow(part["vectors"]),
                                _deserialize_arrow(part["links"]),
                            )
                            for part in parts
                        )
                    )
                    loaded_key = key
                    stored = pa.concat_tables(stored)
                    links = pa.concat_tables(links)["links"]
                    vectors = _unit_vectors(stored)
                    index = RangeSearch(
                        SmallWorld.from_rows(vectors, degree, links), vectors, threshold
                    )
                elif loaded_key == key:
                    for part in parts:
                        yield _spanning_links(
                            index,
                            stored,
                            _deserialize_arrow(part["vectors"]),
                            initial_beam,
                            min_recall,
                        )

        return _distribute_to_graphs(packs).mapInArrow(
            search_partition, "a binary, b binary, recall double"
        )

    def _count_links(self, members: DataFrame) -> DataFrame:
        """Return each node's ``component_id`` and its count of similar rows (``within_reach``), including its own."""
        block = F.pmod(F.xxhash64("node"), F.col("blocks"))
        members = members.withColumns(
            {"block": block, "outsider_blocks": F.col("blocks")}
        )
        tiles = buckets.replicate_to_tiles(
            members.withColumnRenamed("component", "bucket")
        )
        threshold = self.threshold

        def count_neighbors(tile: pa.Table) -> pa.Table:
            vectors = _unit_vectors(tile)
            weights = tile["rows"].to_numpy()
            block_ids = tile["block"].to_numpy()
            left, right = (
                np.flatnonzero(block_ids == tile[side][0].as_py())
                for side in ("left", "right")
            )
            is_diagonal = tile["left"][0] == tile["right"][0]
            counts = weights * is_diagonal
            for chunk, is_match in brute_force_scan(
                vectors[left], vectors[right], threshold
            ):
                if is_diagonal:
                    is_match &= left[chunk, None] < right
                counts[left[chunk]] += is_match @ weights[right]
                counts[right] += weights[left[chunk]] @ is_match
            return tile.select(["node", "component_id"]).append_column(
                "reach", pa.array(counts)
            )

        schema = "node binary, component_id long, reach long"
        tile_counts = tiles.groupBy("bucket", "left", "right").applyInArrow(
            count_neighbors, schema
        )
        return tile_counts.groupBy("node", "component_id").agg(
            F.sum("reach").alias("within_reach")
        )


def _serialize_arrow(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_arrow(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(payload).read_all()


def _distribute_to_graphs(packs: DataFrame) -> DataFrame:
    """Replicate packs to one partition per ``graph``, sorting its own packs before the query packs (``asks``)."""
    replicated = packs.withColumn(
        "graph", F.explode(F.sequence(F.lit(-1), F.col("shards") - 1))
    )
    is_query = F.col("graph") >= 0
    updates = {
        "graph": F.when(is_query, F.col("graph")).otherwise(F.col("shard")),
        "links": F.when(~is_query, F.col("links")),
    }
    partitioned = _repartition_by_shard(
        replicated.withColumns({"asks": is_query, **updates}), "graph"
    )
    return partitioned.sortWithinPartitions(
        "graph", "dimensions", "asks", "shard", "part"
    )


def _spanning_links(
    index: RangeSearch,
    stored: pa.Table,
    queries: pa.Table,
    initial_beam: int,
    min_recall: float,
) -> pa.RecordBatch:
    vectors = _unit_vectors(queries)
    beam, recall = index.audited_beam(vectors, initial_beam, min_recall)
    groups = index.groups(vectors, beam)
    # The first row is a self-loop, so that a search with no matches still reports its recall.
    linked_indices = np.append(0, np.flatnonzero(groups != np.arange(len(groups))))
    node_keys = pa.concat_tables([stored, queries])["node"].combine_chunks()
    endpoints = {
        "a": node_keys.take(groups[linked_indices]),
        "b": node_keys.take(linked_indices),
    }
    return pa.record_batch(
        {**endpoints, "recall": np.full(len(linked_indices), recall)}
    )


def _repartition_by_shard(rows: DataFrame, shard: str) -> DataFrame:
    """Give each shard its own partition, since each is expensive to process."""
    return rows.repartitionById(rows.agg(F.max("shards")).first()[0] or 1, shard)
