"""Link all similar texts that share a hash bucket, avoiding an all-pairs comparison within buckets.

1. Compare each member with its bucket's pivot. This resolves a bucket of near-duplicates of any
   size in linear time, and the resulting edges group texts into connected components.
2. A bucket remains open (unresolved) if its non-pivot members span multiple components. Only members
   outside the largest component (outsiders) still need to be compared with the rest.
3. Merge overlapping buckets that have many outsiders, then split them by their members' rarest
   words (prefix filtering). Neither step separates a similar pair.
4. Compare the remaining candidates in bounded-size tiles, emitting only edges between components.

Bucket sizes are not capped, so two similar texts in a bucket are connected regardless of its other members.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.cluster import broadcast_if_small, checkpoint
from topicloom.llm.components import connected_components
from topicloom.llm.edit_distance import allowed_edits, may_be_similar, parity_signature

TILE_KEY_COLUMNS = ["bucket", "left", "right"]

# A bucket is hot if a 1-in-64 sample has at least this many of its members. A bucket of 2,000 almost always qualifies.
_PROBE_RATE, _HOT_PROBES = 64, 4

# Number of most frequent words per group to rank by count. All other words are treated as rarer and ordered
# by hash. Any ordering shared by all members produces the same edges.
_COMMON_WORDS = 2048


def is_in_skew_sample(text_hash: Column) -> Column:
    """Test whether a text is in the sample :func:`build_star_pairs` uses to detect hot buckets. Any text hash works."""
    return text_hash % _PROBE_RATE == 0


def build_star_pairs(
    entries: DataFrame, skew_sample: DataFrame, similarity: float
) -> DataFrame:
    """Build distinct ``(pivot, tag)`` pairs from rows with a text's numeric ``tag``, ``length`` and ``bucket``.

    Any member can be its bucket's pivot. For a hot bucket, the pivot is aggregated from ``skew_sample``, a subset
    of ``entries``, and rows are partitioned by tag to avoid skew. Only the rows of small buckets are co-located.
    In those buckets, a member is dropped if no other member is close enough in length to match.
    """
    sample_counts = skew_sample.groupBy("bucket").agg(
        F.min("tag").alias("known"), F.count("*").alias("probes")
    )
    hot_buckets = broadcast_if_small(
        sample_counts.filter(F.col("probes") >= _HOT_PROBES).drop("probes")
    )
    rekeyed = entries.join(hot_buckets, "bucket", "left").withColumn(
        "bucket", F.expr("if(known IS NULL, bucket, tag)")
    )

    window = Window.partitionBy("bucket")
    length = F.col("length")
    is_small = F.col("known").isNull()
    prev_len, next_len = (
        offset_fn(length).over(window.orderBy(length)) for offset_fn in (F.lag, F.lead)
    )
    near_prev, near_next = (
        b - a <= allowed_edits(b, similarity)
        for a, b in ((prev_len, length), (length, next_len))
    )
    # Most buckets are singletons. Filtering them out first only needs a sort by bucket, which is a fast radix sort.
    non_singletons = rekeyed.withColumn("members", F.count("*").over(window)).filter(
        (F.col("members") > 1) | ~is_small
    )
    candidates = non_singletons.withColumn(
        "stays", near_prev | near_next | ~is_small
    ).filter("stays")
    pivot = F.coalesce("known", F.min(F.when(is_small, F.col("tag"))).over(window))
    return checkpoint(
        candidates.select(pivot.alias("pivot"), "tag").filter("pivot != tag").distinct()
    )


def get_paired_tags(pairs: DataFrame) -> DataFrame:
    """Return the distinct tags on either side of the pairs from :func:`build_star_pairs`."""
    return pairs.select(F.explode(F.array("pivot", "tag")).alias("tag")).distinct()


def replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to its tiles. A tile pairs a ``left`` outsider block with a ``right`` block.

    Each member belongs to one ``block`` of its bucket's ``blocks``. The first ``outsider_blocks`` pair with every block.
    """
    replicated = members.withColumn(
        "met", F.explode(F.sequence(F.lit(0), _tile_count() - 1))
    )
    tile_columns = {
        "left": F.least("block", "met"),
        "right": F.greatest("block", "met"),
    }
    return (
        replicated.withColumns(tile_columns)
        .drop("met", "blocks", "outsider_blocks")
        .repartition(*TILE_KEY_COLUMNS)
    )


def _tile_count() -> Column:
    return F.when(F.col("block") < F.col("outsider_blocks"), F.col("blocks")).otherwise(
        F.col("outsider_blocks")
    )


def _merge_overlapping_groups(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Merge each large group into the one that is largest for most of its members. Boilerplate causes many overlaps."""
    target = F.max(F.struct("tile_rows", "crowd")).over(Window.partitionBy("node"))[
        "crowd"
    ]
    votes = (
        members.join(broadcast_if_small(large_groups), "crowd")
        .withColumn("home", target)
        .groupBy("crowd", "home")
        .count()
    )
    merges = votes.withColumn(
        "size", F.sum("count").over(Window.partitionBy("crowd"))
    ).filter("2 * count > size")
    with_targets = members.join(
        broadcast_if_small(merges.select("crowd", "home")), "crowd", "left"
    )
    return (
        with_targets.withColumn("crowd", F.coalesce("home", "crowd"))
        .drop("bucket", "home")
        .distinct()
    )


def _rebucket_by_rare_words(members: DataFrame) -> DataFrame:
    """Replicate each member to one bucket per word in its ``rarest`` array."""
    exploded = members.withColumn("rarest", F.explode("rarest"))
    return exploded.withColumn("bucket", F.xxhash64("crowd", "rarest")).drop("rarest")


def _assign_blocks(members: DataFrame, layouts: DataFrame) -> DataFrame:
    """Assign each member a ``block``, dropping members of buckets that have no layout."""
    with_layout = members.join(
        broadcast_if_small(layouts.drop("tile_rows", "word_rows")), ["crowd", "bucket"]
    )
    node_hash = F.xxhash64("node")
    outsider_blocks = F.col("outsider_blocks")
    is_insider = (F.col("component") == F.col("largest")) & (F.col("blocks") > 1)
    block = F.when(
        is_insider,
        outsider_blocks + F.pmod(node_hash, F.col("blocks") - outsider_blocks),
    )
    return with_layout.withColumn(
        "block", block.otherwise(F.pmod(node_hash, outsider_blocks))
    ).drop("largest")


@dataclass(frozen=True)
class SimilarityLinker:
    """Links bucket members that meet the edit ``similarity`` threshold.

    ``texts`` is a materialized table of ``tag``, a unique ``node`` and ``words``, an array of hashes. Exact duplicates
    are represented by one text. Tag collisions only add candidate pairs. Most pairs are pruned before any
    words are shuffled, using a ``summary`` of each text's length and ``parity_longs`` longs of parity bits.

    ``matching`` keeps the pairs ``(a, b)`` whose words ``of_a`` and ``of_b`` are similar. ``spanning`` takes texts from
    :func:`replicate_to_tiles` with their ``component`` and returns edges ``(a, b)`` between components. Each row holds
    its tile's group (``crowd``) and all its text's groups (``crowds``). A pair may be deferred to its lowest shared group.
    """

    texts: DataFrame
    similarity: float
    parity_longs: int
    block_rows: int
    matching: Callable[[DataFrame], DataFrame]
    spanning: Callable[[DataFrame], DataFrame]

    def components(self, pairs: DataFrame) -> DataFrame:
        """Return ``(node, component)`` for every linked text, given the pairs from :func:`build_star_pairs`.

        Buckets that share a pivot form one group, identified by the ``crowd`` column.
        """
        summaries = checkpoint(self._summaries())
        members = checkpoint(
            pairs.toDF("crowd", "tag").join(summaries, "tag").drop("tag")
        )
        first_pass = checkpoint(
            connected_components(self._pivot_links(members, summaries))
        )
        members = members.join(first_pass, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        second_pass = connected_components(
            self.spanning(
                self._contenders(replicate_to_tiles(self.open_buckets(members)))
            )
        )
        combined = first_pass.join(
            second_pass.toDF("component", "merged"), "component", "full"
        )
        return combined.selectExpr(
            "coalesce(node, component) AS node",
            "coalesce(merged, component) AS component",
        )

    def open_buckets(self, members: DataFrame) -> DataFrame:
        """Assign members of unresolved buckets to blocks, splitting a group if that yields fewer tile rows."""
        members, layouts = self._whole(members)
        if not (
            large_groups := layouts.filter("outsider_blocks > 1").select(
                "crowd", "tile_rows"
            )
        ).isEmpty():
            members, layouts = self._whole(
                _merge_overlapping_groups(members, large_groups)
            )
        # Splitting produces one row per rare word, so only try it where tiling would produce more rows.
        oversized = layouts.filter("tile_rows > word_rows").select("crowd", "tile_rows")
        if oversized.isEmpty():
            return _assign_blocks(members, layouts)
        with_rarest = self._with_rarest_words(
            members.join(broadcast_if_small(oversized.select("crowd")), "crowd")
        )
        split_layouts = checkpoint(self._layouts(_rebucket_by_rare_words(with_rarest)))
        savings = (
            oversized.union(split_layouts.select("crowd", -F.col("tile_rows")))
            .groupBy("crowd")
            .agg(F.sum("tile_rows"))
        )
        to_split = broadcast_if_small(
            savings.filter(F.col("sum(tile_rows)") > 0).select("crowd")
        )
        final_layouts = layouts.join(to_split, "crowd", "left_anti").union(
            split_layouts.join(to_split, "crowd")
        )
        return _assign_blocks(
            members.unionByName(
                _rebucket_by_rare_words(with_rarest.join(to_split, "crowd"))
            ),
            final_layouts,
        )

    def _summaries(self) -> DataFrame:
        tokens = self.texts.select(
            "tag",
            "node",
            F.size("words").alias("length"),
            F.explode("words").alias("word"),
        )
        signatures = tokens.groupBy("tag", "node", "length").agg(
            parity_signature(F.col("word"), self.parity_longs).alias("parity")
        )
        return signatures.groupBy(
            "tag", F.struct("length", "parity").alias("summary")
        ).agg(F.min("node").alias("node"))

    def _may_match(self) -> Column:
        return may_be_similar(
            F.col("summary"), F.col("other"), self.similarity, self.parity_longs
        )

    def _pivot_links(self, members: DataFrame, summaries: DataFrame) -> DataFrame:
        pairs = members.join(summaries.toDF("crowd", "other", "a"), "crowd").filter(
            self._may_match()
        )
        pairs = pairs.selectExpr("a", "node AS b")
        words = self.texts.select("node", "words")
        return self.matching(
            pairs.join(words.toDF("a", "of_a"), "a").join(words.toDF("b", "of_b"), "b")
        )

    def _whole(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Treat each group as a single bucket and return the members and bucket layouts."""
        members = checkpoint(members.withColumn("bucket", F.col("crowd")))
        return members, checkpoint(self._layouts(members))

    def _layouts(self, members: DataFrame) -> DataFrame:
        """Plan blocks of about ``block_rows`` rows for each unresolved bucket. Small buckets get a single block."""
        prefix_length = allowed_edits(F.col("summary.length"), self.similarity) + 1
        aggregates = F.count("*").alias("count"), F.sum(prefix_length).alias(
            "word_rows"
        )
        by_bucket = (
            members.groupBy("crowd", "bucket", "component")
            .agg(*aggregates)
            .groupBy("crowd", "bucket")
        )
        sizes = by_bucket.agg(
            F.sum("count"),
            F.max("count"),
            F.max_by("component", "count"),
            F.sum("word_rows"),
        )
        sizes = sizes.toDF(
            "crowd", "bucket", "size", "inside", "largest", "word_rows"
        ).filter("size > inside")
        num_insiders = F.when(
            F.col("size") > self.block_rows, F.col("inside")
        ).otherwise(0)
        num_outsiders = F.col("size") - num_insiders
        outsider_blocks = F.ceil(num_outsiders / self.block_rows)
        num_blocks = outsider_blocks + F.ceil(num_insiders / self.block_rows)
        tile_rows = num_outsiders * num_blocks + num_insiders * outsider_blocks
        layout_columns = {
            "outsider_blocks": outsider_blocks,
            "blocks": num_blocks,
            "tile_rows": tile_rows,
        }
        return sizes.withColumns(layout_columns).drop("size", "inside")

    def _with_rarest_words(self, members: DataFrame) -> DataFrame:
        """Add a ``rarest`` column with each member's ``allowed_edits + 1`` least frequent words within its group.

        All members use the same word ordering, so two similar texts both retain their rarest shared word.
        """
        with_words = self.texts.select("node", "words").join(
            broadcast_if_small(members), "node"
        )
        tokens = with_words.select(
            "crowd", F.explode(F.array_distinct("words")).alias("word")
        )
        rank = F.row_number().over(
            Window.partitionBy("crowd").orderBy(F.desc("count"), "word")
        )
        top_words = (
            tokens.groupBy("crowd", "word")
            .count()
            .withColumn("rank", rank)
            .filter(F.col("rank") <= _COMMON_WORDS)
        )
        common_words = F.sort_array(
            F.collect_list(F.struct("rank", "word")), asc=False
        )["word"]
        with_words = with_words.join(
            broadcast_if_small(
                top_words.groupBy("crowd").agg(common_words.alias("common"))
            ),
            "crowd",
        )
        rarest_first = F.concat(
            F.sort_array(F.array_except("words", "common")),
            F.array_intersect("common", "words"),
        )
        prefix = F.slice(
            rarest_first, 1, allowed_edits(F.size("words"), self.similarity) + 1
        )
        return checkpoint(
            with_words.withColumn("rarest", prefix).drop("words", "common")
        )

    def _contenders(self, tiles: DataFrame) -> DataFrame:
        """Keep rows whose summary may match another component in the same tile, then join in their words."""
        others = tiles.select(*TILE_KEY_COLUMNS, "block", "component", "summary")
        others = others.toDF(
            *(f"other_{name}" for name in others.columns[:-1]), "other"
        )
        join_conditions = [
            F.col(name) == F.col(f"other_{name}") for name in TILE_KEY_COLUMNS
        ]
        join_conditions += [
            F.expr(
                "component != other_component AND (left = right OR block != other_block)"
            ),
            self._may_match(),
        ]
        node_groups = F.collect_set("crowd").over(Window.partitionBy("node"))
        candidates = broadcast_if_small(
            tiles.join(others, join_conditions, "left_semi").withColumn(
                "crowds", node_groups
            )
        )
        return (
            self.texts.select("node", "words")
            .join(candidates, "node")
            .repartition(*TILE_KEY_COLUMNS)
        )
