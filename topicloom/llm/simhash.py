"""Weighted SimHash for short texts, split into blocks that serve as join keys. Uses only Spark SQL.

The features are the distinct shingles starting at each word, wrapping around at the end of the text.
Each shingle votes on all bits of one block, and each bit is the sign of its weighted vote sum. An edit
therefore affects few blocks, and by the pigeonhole principle similar texts match on one of the others.

With uniform weights, a wide block would change with almost any of its shingles, and a narrow one would
collide for unrelated texts. Weights therefore follow a heavy-tailed distribution, as in very sparse stable
projections (Li, 2007). One shingle then almost always dominates its block, making it robust to edits elsewhere.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.once import let, with_column_once
from topicloom.functions.unrolled import transform_by_index
from topicloom.llm.edit_distance import allowed_edits

BLOCKS, BLOCK_BITS = 9, 48
SHINGLE_WORDS, SHORT_WORDS = 4, 9

# A vote is a 64-bit shingle hash whose low bits vote on the block's bits. Half its rank in the hash space
# falls in one block's span, and its weight decays with the offset into that span, raised to TAIL_POWER.
BLOCK_SPAN = (1 << 63) // BLOCKS + 1
TAIL_POWER = 32

_RIVALS = 5
# A vote at this multiple of the top vote's span offset is lost to rounding when their weights are added.
_HORIZON = 4


def with_votes(texts: DataFrame, similarity: float) -> DataFrame:
    """Add ``votes``, the shingle hashes of ``words``, sorted by block and then by descending weight.

    Uses the widest shingles for which the edits allowed by ``similarity`` leave at least one intact.
    """
    width = max(
        (
            size
            for size in range(2, SHINGLE_WORDS + 1)
            if size * (1 - similarity) < 1 - 1e-6
        ),
        default=1,
    )

    def shingle_hash_sql(index: str) -> str:
        shingle = (f"get(ring, {index} + {offset})" for offset in range(width))
        return f"xxhash64({', '.join(shingle)})"

    # A text shorter than one shingle wraps around multiple times.
    rows = with_column_once(
        texts,
        "ring",
        F.concat("words", *[F.slice("words", 1, width - 1)] * (width - 1)),
    )
    return rows.withColumn(
        "votes", F.sort_array(transform_by_index("words", shingle_hash_sql))
    ).drop("ring")


def buckets_of(texts: DataFrame, similarity: float, exact: bool = False) -> DataFrame:
    """Return a ``(tag, length, bucket)`` row per non-empty block of each text, or per vote if ``exact`` is set.

    Short texts have too few shingles to match reliably, so they also get a bucket per single-word deletion.
    """
    votes = F.col("votes")
    index = F.col("place")
    value = F.col("value")
    hashed = with_votes(
        texts.withColumn("short", _short_text_keys(F.col("words"), similarity)),
        similarity,
    )
    hashed = hashed.withColumn("length", F.size("words"))
    rows = hashed.select(
        "tag",
        "length",
        "votes",
        F.posexplode(F.concat("votes", "short")).alias("place", "value"),
    )
    if exact:
        return rows.select("tag", "length", value.alias("bucket"))
    rows = rows.withColumn("is_short_key", index >= F.size(votes))
    key_rows = rows.filter(
        F.col("is_short_key")
        | ~_vote_block(value).eqNullSafe(_vote_block(F.get(votes, index - 1)))
    )
    key_rows = with_column_once(
        key_rows, "votes", F.when(~_is_dominant_vote(votes, index, value), votes)
    )
    sign_bits = F.when(
        votes.isNull(), value.bitwiseAND((1 << BLOCK_BITS) - 1)
    ).otherwise(_weighted_sign_bits(votes, value))
    block_key = F.shiftleft(_vote_block(value), BLOCK_BITS) + sign_bits
    return key_rows.select(
        "tag",
        "length",
        F.when(F.col("is_short_key"), value).otherwise(block_key).alias("bucket"),
    )


def _short_text_keys(words: Column, similarity: float) -> Column:
    """Return deletion-neighborhood hashes, so that short texts one edit apart share a key."""
    deletions = F.transform(
        words,
        lambda _, skip_index: F.xxhash64(F.filter(words, lambda _, i: i != skip_index)),
    )
    deletions = F.when(
        allowed_edits(F.size(words), similarity) > 0, deletions
    ).otherwise(F.array())
    return F.when(
        F.size(words) <= SHORT_WORDS, F.array_append(deletions, F.xxhash64(words))
    ).otherwise(F.array())


def _vote_rank(vote: Column) -> Column:
    return F.shiftright(vote, 1) + (1 << 62)


def _vote_block(vote: Column) -> Column:
    return F.call_function("div", _vote_rank(vote), F.lit(BLOCK_SPAN))


def _relative_vote_weight(vote: Column, top_vote: Column) -> Column:
    """Return a vote's weight relative to ``top_vote``, or 0 if they are in different blocks."""
    ratio = F.pow(
        (_vote_rank(top_vote) % BLOCK_SPAN + 1) / (_vote_rank(vote) % BLOCK_SPAN + 1),
        TAIL_POWER,
    )
    return F.when(_vote_block(vote) == _vote_block(top_vote), ratio).otherwise(0.0)


def _is_dominant_vote(votes: Column, index: Column, top_vote: Column) -> Column:
    """Check whether a block's top vote is guaranteed to decide every bit, so the weighted sum can be skipped."""
    *weights, min_weight = (
        _relative_vote_weight(F.get(votes, index + offset), top_vote)
        for offset in range(1, _RIVALS + 1)
    )
    return F.when(weights[0] * F.size(votes) < 1, True).otherwise(
        sum(weights, min_weight * F.size(votes)) < 1
    )


def _weighted_sign_bits(votes: Column, top_vote: Column) -> Column:
    """Compute each bit of a block as the sign of the weighted sum of its votes."""

    def compute_sign_bits(weighted_votes: Column) -> Column:
        def append_bit(sign_bits: Column, bit: Column) -> Column:
            def add_vote(acc: Column, weighted_vote: Column) -> Column:
                return acc + weighted_vote["weight"] * (
                    2 * F.getbit(weighted_vote["vote"], bit) - 1
                )

            return 2 * sign_bits + (
                F.aggregate(weighted_votes, F.lit(0.0), add_vote) > 0
            ).cast("long")

        return F.aggregate(
            F.sequence(F.lit(BLOCK_BITS - 1), F.lit(0)),
            F.lit(0).cast("long"),
            append_bit,
        )

    def attach_weights(upper_bound: Column) -> Column:
        in_range = F.array_distinct(
            F.filter(votes, lambda vote: vote.between(top_vote, upper_bound))
        )
        return F.transform(
            in_range,
            lambda vote: F.struct(
                vote.alias("vote"),
                _relative_vote_weight(vote, top_vote).alias("weight"),
            ),
        )

    max_offset = 2 * F.least(
        (_HORIZON - 1) * (_vote_rank(top_vote) % BLOCK_SPAN + 1), F.lit(BLOCK_SPAN)
    )
    return let(
        let(
            F.coalesce(F.try_add(top_vote, max_offset), F.lit((1 << 63) - 1)),
            attach_weights,
        ),
        compute_sign_bits,
    )
