"""Exact and fuzzy line deduplication, implemented entirely in Spark SQL."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.cluster import broadcast_if_small, checkpoint
from topicloom.functions.once import let, with_column_once
from topicloom.llm import buckets, simhash
from topicloom.llm.components import connected_components
from topicloom.llm.documents import document_key, unpack_columns, join_findings
from topicloom.llm.edit_distance import are_similar, may_be_similar

_WORD_CHARACTER = r"[\p{L}\p{N}\p{M}]"
# Kana and Han, which are written without spaces.
_CJK_RANGES = r"\u3041-\u30fa\u3400-\u9fff"
# The first alternative avoids Unicode category lookups for most words, and the lookahead does so for most separators.
_WORD = rf"[a-z]++(?![^\x00-/])|(?![\x00-/])(?:[[^{_CJK_RANGES}]&&{_WORD_CHARACTER}]+|[{_CJK_RANGES}])"
# Matches only spaces and Latin-1 alphanumerics. Listing them explicitly allows a single table lookup per character.
_PLAIN_TEXT_PATTERN = (
    rf"\A(?>[ {''.join(filter(str.isalnum, map(chr, range(256))))}]*)\z"
)

# A line's tag is shuffled with each of its blocks, so it is kept short. A collision only adds a candidate.
_TAG_BITS = 48
_TAGS_PER_ROW = 8

_PARITY_LONGS = 4
_TILE_ROWS = 512


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return each ``line`` containing a word, with a 96-bit key (``hash``, ``check``) and its position (``place``)."""
    keyed = documents.select(document_key().alias("document"), "text")
    lines = keyed.select(
        "document", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    # Regex matching copies its input, so start with the first character, which is usually enough.
    has_word = F.substring("line", 1, 1).rlike(_WORD_CHARACTER) | F.col("line").rlike(
        _WORD_CHARACTER
    )
    return lines.filter(has_word).select(
        F.xxhash64("line").alias("hash"),
        F.crc32(F.col("line").cast("binary")).alias("check"),
        F.struct("document", "number").alias("place"),
        "line",
    )


def _words(line: str) -> Column:
    """Tokenize a line into word hashes, using a faster split if the only separators are spaces, periods and commas."""

    def tokenize(text: Column) -> Column:
        regex_tokens = F.regexp_extract_all(text, F.lit(_WORD), 0)
        return F.when(
            text.rlike(_PLAIN_TEXT_PATTERN), F.array_remove(F.split(text, " "), "")
        ).otherwise(regex_tokens)

    normalized = F.replace(
        F.replace(F.lower(line), F.lit("."), F.lit(" ")), F.lit(","), F.lit(" ")
    )
    return F.transform(let(normalized, tokenize), lambda word: F.hash(word))


def _filter_similar_pairs(pairs: DataFrame, similarity: float) -> DataFrame:
    return pairs.filter(are_similar(F.col("of_a"), F.col("of_b"), similarity)).select(
        "a", "b"
    )


def _tile_links(
    left: DataFrame, right: DataFrame, pair_filter: str, similarity: float
) -> DataFrame:
    """Return the component pairs ``(a, b)`` linked by similar lines. Lines are compared within each tile."""
    join_keys = [*buckets.TILE_KEY_COLUMNS, "crowd"]
    side_columns = ("node", "component", "summary", "crowds", "words")
    left, right = (
        lines.selectExpr(
            *join_keys, *(f"{name} AS {name}_{suffix}" for name in side_columns)
        )
        for lines, suffix in ((left, "a"), (right, "b"))
    )
    is_link = (
        (F.col("component_a") != F.col("component_b"))
        & may_be_similar(
            F.col("summary_a"), F.col("summary_b"), similarity, _PARITY_LONGS
        )
        & F.expr(pair_filter)
        & are_similar(F.col("words_a"), F.col("words_b"), similarity)
    )
    return (
        left.join(right, join_keys)
        .filter(is_link)
        .selectExpr("component_a AS a", "component_b AS b")
        .distinct()
    )


def _find_spanning_links(tiles: DataFrame, similarity: float) -> DataFrame:
    """Return enough links between components to span the matches in all tiles.

    The pivot of a large bucket (``crowd``) may fall outside a dense cluster of matches. Each tile therefore
    compares against a local pivot first, which merges such a cluster before the all-pairs comparison.
    """
    tiles = checkpoint(tiles)
    pivot = F.min_by("node", F.xxhash64("node", *buckets.TILE_KEY_COLUMNS)).over(
        Window.partitionBy(*buckets.TILE_KEY_COLUMNS)
    )
    pivots = tiles.withColumn("drawn", pivot).filter("node = drawn")
    merged = checkpoint(
        connected_components(_tile_links(pivots, tiles, "true", similarity))
    )
    tiles = tiles.join(
        broadcast_if_small(merged).toDF("component", "merged"), "component", "left"
    )
    tiles = tiles.withColumn(
        "component", F.coalesce("merged", "component")
    ).repartition(*buckets.TILE_KEY_COLUMNS)
    dedup_filter = "(left < right OR node_a < node_b) AND crowd = array_min(array_intersect(crowds_a, crowds_b))"
    return _tile_links(
        tiles.filter("block = left"),
        tiles.filter("block = right"),
        dedup_filter,
        similarity,
    ).union(merged)


def _flag_lines_by_tag(lines: DataFrame, tags: DataFrame) -> DataFrame:
    """Flag lines whose ``tag`` is in ``tags`` as ``wanted``. Packing several tags per row fits more in a broadcast."""
    tags = checkpoint(tags)
    slot = F.col("tag") % (tags.count() // _TAGS_PER_ROW + 1)
    tags_by_slot = broadcast_if_small(
        tags.groupBy(slot.alias("slot")).agg(F.collect_list("tag").alias("tags"))
    )
    joined = lines.withColumn("slot", slot).join(tags_by_slot, "slot", "left")
    return joined.withColumn("wanted", F.array_contains("tags", F.col("tag")))


def _find_duplicate_lines(
    lines: DataFrame, similarity: float, exact: bool
) -> DataFrame:
    """Return the ``place`` of each line that exactly duplicates an earlier line or is transitively linked to one."""
    line_counts = lines.groupBy("hash", "check").agg(
        F.min("place").alias("first"), F.count("*").alias("rows")
    )
    duplicate_keys = broadcast_if_small(
        line_counts.filter(F.col("rows") > 1).drop("rows")
    )
    lines = lines.join(duplicate_keys, ["hash", "check"], "left")
    lines = lines.withColumn("tag", F.shiftrightunsigned("hash", 64 - _TAG_BITS))
    is_first = F.col("place") == F.coalesce("first", "place")

    unique_lines = lines.filter(is_first).withColumn("words", _words("line"))
    sample = unique_lines.filter(
        buckets.is_in_skew_sample(F.col("place.document.text_hash"))
    )
    star_pairs = buckets.build_star_pairs(
        *(simhash.buckets_of(df, similarity, exact) for df in (unique_lines, sample)),
        similarity,
    )

    # A single extra pass finds the exact duplicates and tokenizes the lines that share a block.
    candidates = _flag_lines_by_tag(lines, buckets.get_paired_tags(star_pairs)).filter(
        F.col("wanted") | ~is_first
    )
    tokenized = candidates.select(
        "tag", "place", F.when(is_first, _words("line")).alias("words")
    )
    tokenized = checkpoint(
        tokenized.withColumn("node", F.monotonically_increasing_id())
    )
    texts = tokenized.filter("words IS NOT NULL")
    exact_duplicates = tokenized.filter("words IS NULL")
    verifiers = (
        partial(verify, similarity=similarity)
        for verify in (_filter_similar_pairs, _find_spanning_links)
    )
    components = buckets.SimilarityLinker(
        texts, similarity, _PARITY_LONGS, _TILE_ROWS, *verifiers
    ).components(star_pairs)

    members = checkpoint(components.join(texts.select("node", "place"), "node"))
    first_occurrences = members.groupBy("component").agg(F.min("place").alias("place"))
    return (
        members.join(first_occurrences, "place", "left_anti")
        .select("place")
        .union(exact_duplicates.select("place"))
    )


def drop_repeated_lines(
    documents: DataFrame, similarity: float = 0.8, exact: bool = False
) -> DataFrame:
    """Remove duplicate and near-duplicate lines from ``text``, and add ``n_lines`` and ``n_removed``.

    Text is split on line feeds. Words are lowercased runs of letters and digits, or single Han or kana
    characters. Two lines are linked if they share a SimHash block and their word-level edit distance is
    at most ``1 - similarity`` times the longer line's length. Each connected component keeps its first
    occurrence by ``doc_id`` and line number. At the default similarity, blocking recall is over 90% for
    pairs with a fifth of their words changed at random, over 99% with a tenth changed, and 100% for lines
    of up to nine words. With ``exact``, no pair is missed, at the cost of one shuffled row per word.

    Lines without a letter or digit are always kept, and kept lines are unchanged. Every row is returned,
    and empty input produces empty output. Null text stays null and, like empty text, has zero lines. Null
    ids sort last, and ties on id are broken by text hash. Rows with the same id and text count as one
    document and get the same result. The two counts overwrite existing columns of the same name. Lines are
    never truncated; comparing two very long lines takes quadratic time if they differ near both ends and
    are heavily misaligned in between.
    """
    if not 0 < similarity <= 1:
        raise ValueError(f"similarity must be above 0 and at most 1: {similarity}")
    duplicates = _find_duplicate_lines(_explode_lines(documents), similarity, exact)
    findings = duplicates.groupBy("place.document").agg(
        F.collect_set("place.number").alias("dropped")
    )

    text = F.col("row.text")
    dropped_indices = F.coalesce("dropped", F.array())
    rows = with_column_once(
        join_findings(documents, findings), "lines", F.split(text, "\n")
    )
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), dropped_indices
    )
    deduplicated_text = F.array_join(
        F.transform(kept_indices, lambda i: F.col("lines")[i]), "\n"
    )
    return unpack_columns(
        rows,
        text=F.when(F.col("dropped").isNull(), text).otherwise(deduplicated_text),
        n_lines=F.when(text != "", F.size("lines")).otherwise(0).cast("long"),
        n_removed=F.size(dropped_indices).cast("long"),
    )
