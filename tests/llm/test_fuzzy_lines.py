from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_column, physical_plan
from tests.llm.made_up import (
    TextGenerator,
    edit_distance,
    reference_components,
    plain_words,
    is_similar,
)
from topicloom.llm import fuzzy_lines, simhash
from topicloom.llm.edit_distance import are_similar
from topicloom.llm.fuzzy_lines import drop_repeated_lines


def get_retained_doc_ids(table, lines, **options):
    cleaned_df = drop_repeated_lines(table(enumerate(lines)), **options)
    return set(collect_column(cleaned_df.filter("n_removed = 0"), "doc_id"))


def apply_random_edits(gen, line, n_edits):
    """Return ``line`` with words substituted, inserted or deleted at random positions."""
    words = line.split()
    for pos in sorted(gen.random.sample(range(len(words)), n_edits), reverse=True):
        words[pos : pos + 1] = gen.random.choice(
            [gen.words(1), [*gen.words(1), words[pos]], []]
        )
    return " ".join(words)


def test_simhash_block_bits_match_signs_of_weighted_vote_sums(spark):
    rng = TextGenerator().random
    rows = [
        (tag, [rng.randrange(500) for _ in range(rng.randint(10, 60))])
        for tag in range(1200)
    ]
    texts_df = spark.createDataFrame(
        [*rows, (-1, [1, 2, 3] * 50)], "tag long, words array<int>"
    )
    expected, n_minhash_mismatches = [], 0
    for tag, votes in (
        simhash.with_votes(texts_df, 0.8).select("tag", "votes").collect()
    ):
        blocks = defaultdict(dict)
        for vote in votes:
            block, offset = divmod((vote + (1 << 63)) // 2, simhash.BLOCK_SPAN)
            blocks[block][vote] = (
                float(Fraction(simhash.BLOCK_SPAN, offset + 1)) ** simhash.TAIL_POWER
            )
        for block, weights in blocks.items():
            bit_sums = (
                sum(
                    weight if vote >> bit & 1 else -weight
                    for vote, weight in weights.items()
                )
                for bit in range(simhash.BLOCK_BITS)
            )
            sign_bits = sum(
                (bit_sum > 0) << bit for bit, bit_sum in enumerate(bit_sums)
            )
            n_minhash_mismatches += sign_bits != min(weights) % (
                1 << simhash.BLOCK_BITS
            )
            expected.append((tag, block << simhash.BLOCK_BITS | sign_bits))
    assert n_minhash_mismatches > 0
    assert_rows_equal(
        simhash.buckets_of(texts_df, 0.8).select("tag", "bucket"), expected
    )


@pytest.mark.parametrize("similarity, width", [(0.5, 1), (0.6, 2), (0.75, 3), (0.8, 4)])
def test_shared_vote_count_equals_shared_shingle_count(spark, similarity, width):
    rng = TextGenerator().random
    texts = [rng.choices(range(3), k=rng.randint(4, 12)) for _ in range(60)]
    shingles = [
        {tuple((words * 2)[start : start + width]) for start in range(len(words))}
        for words in texts
    ]
    texts_df = spark.createDataFrame(enumerate(texts), "tag long, words array<int>")
    votes = {
        row.tag: set(row.votes)
        for row in simhash.with_votes(texts_df, similarity).collect()
    }
    for left, right in combinations(votes, 2):
        assert len(votes[left] & votes[right]) == len(shingles[left] & shingles[right])


def test_vote_hashing_uses_codegen_and_covers_all_shingles_at_any_length(spark):
    rng = TextGenerator().random
    texts = [
        [rng.randrange(1 << 31) for _ in range(count)]
        for count in (*range(1, 34), 127, 128, 129, 130, 1000)
    ]
    rows = [
        (words, [(words * 4)[start : start + 4] for start in range(len(words))])
        for words in texts
    ]
    votes_df = simhash.with_votes(
        spark.createDataFrame(rows, "words array<int>, shingles array<array<int>>"), 0.8
    )
    assert "xxhash64" in physical_plan(votes_df).partition("lambdafunction")[0]
    expected = F.sort_array(
        F.transform("shingles", lambda shingle: F.xxhash64(shingle))
    )
    assert collect_column(
        votes_df.withColumn("agrees", F.col("votes") == expected), "agrees"
    ) == [True] * len(texts)


def test_split_tokenization_matches_regex_tokenization(spark):
    chars = [*map(chr, range(0x180)), "\u0301", "Σ", "語", "の", "\u3000", "😀"]
    lines = [
        template.format(char)
        for char in chars
        for template in ("{0}", "Ab{0}c, {0}.d  e{0}", " {0}1.")
    ]
    regex_words = F.regexp_extract_all(F.lower("line"), F.lit(fuzzy_lines._WORD), 0)
    is_mismatch = fuzzy_lines._words("line") != F.transform(
        regex_words, lambda word: F.hash(word)
    )
    assert (
        spark.createDataFrame(zip(lines), "line string").filter(is_mismatch).collect()
        == []
    )


def test_blocking_recall_exceeds_90_percent_within_edit_threshold(table):
    gen, lines, percents = TextGenerator(), [], (2, 5, 10, 15, 20)
    for count in (10, 15, 25, 50, 100, 300) * 100:
        for percent in percents:
            line = gen.text(count)
            lines += [
                line,
                apply_random_edits(gen, line, max(count * percent // 100, 1)),
            ]
    retained = get_retained_doc_ids(table, lines)
    assert retained >= set(range(0, len(lines), 2))
    miss_rate = {
        pct: len(retained & set(range(2 * i + 1, len(lines), 10))) / 600
        for i, pct in enumerate(percents)
    }
    assert miss_rate[20] < 0.1 and max(miss_rate[2], miss_rate[5], miss_rate[10]) < 0.01


def test_exact_mode_removes_all_duplicates_within_20_percent_edit_distance(table):
    gen, lines = TextGenerator(), []
    for count in (10, 15, 24, 50, 100):
        for percent in (2, 5, 10, 15, 20) * 4:
            line = gen.text(count)
            lines += [
                line,
                apply_random_edits(gen, line, max(count * percent // 100, 1)),
            ]
        # Evenly spaced edits are the worst case: they leave the fewest shingles intact.
        for start in range(5):
            line = gen.text(count)
            lines += [line, gen.changed(line, range(start, count // 5 * 5, 5))]
    assert get_retained_doc_ids(table, lines, exact=True) == set(
        range(0, len(lines), 2)
    )


@pytest.mark.parametrize("percent", [50, 75, 80])
def test_exact_mode_matches_brute_force_on_small_vocabulary(table, percent):
    rng = TextGenerator().random
    words = [
        rng.choices("abc" if percent > 50 else "abcdefghijkl", k=rng.randint(1, 16))
        for _ in range(200)
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(words), 2)
        if 100 * edit_distance(left, right)
        <= (100 - percent) * max(len(left), len(right))
    ]
    expected = set(reference_components(range(len(words)), edges).values())
    assert (
        get_retained_doc_ids(
            table, map(" ".join, words), similarity=percent / 100, exact=True
        )
        == expected
    )


def test_deduplicates_five_to_nine_word_lines_after_any_single_edit(table):
    gen, lines = TextGenerator(), []
    for count in range(5, 10):
        for pos in range(count):
            for n_inserted, n_deleted in ((1, 1), (1, 0), (0, 1)):
                words = gen.words(count)
                lines += [
                    " ".join(words),
                    " ".join(
                        words[:pos] + gen.words(n_inserted) + words[pos + n_deleted :]
                    ),
                ]
    assert get_retained_doc_ids(table, lines) == set(range(0, len(lines), 2))


def test_removes_single_substitution_duplicates_but_keeps_templated_lines(table):
    gen, texts = TextGenerator(), {}
    for count in (10, 20, 60):
        lines = [gen.text(count) for _ in range(300)]
        texts[count] = "\n".join(lines + [gen.changed(line, [3]) for line in lines])
    prefix = gen.text(9)
    texts[0] = "\n".join(f"{prefix} a{i} b{i} c{i}" for i in range(3000))
    han = "".join(chr(0x4E00 + 7 * pos) for pos in range(40))
    texts[1] = f"{han}\n{han[:9]}，{han[10:]}。\n{han[::-1]}"
    n_removed = dict(
        drop_repeated_lines(table(texts.items()))
        .select("doc_id", "n_removed")
        .collect()
    )
    assert n_removed[0] == 0 and n_removed[1] == 1
    assert n_removed[10] == n_removed[20] == n_removed[60] == 300


def test_keeps_first_line_per_cluster_matching_brute_force(table, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "_TILE_ROWS", 4)
    gen = TextGenerator()
    originals = [gen.text(gen.random.choice([4, 12, 60, 150])) for _ in range(60)] + [
        gen.text(4000)
    ]
    lines = originals + [gen.changed(line, [3]) for line in originals]
    lines += [f"{line.upper()}!" for line in originals[:9]]
    lines += [originals[0]] * 80 + ["", "---", " "] * 10
    # Lines with the same words match only if the word order is nearly identical.
    words = gen.words(20)
    for shuffled in (gen.random.sample(words, 20) for _ in range(12)):
        lines += [
            " ".join(shuffled),
            " ".join([shuffled[1], shuffled[0], *shuffled[2:]]),
        ]
    gen.random.shuffle(lines)

    positions_with_words = [pos for pos, line in enumerate(lines) if plain_words(line)]
    edges = [
        (left, right)
        for left, right in combinations(positions_with_words, 2)
        if is_similar(plain_words(lines[left]), plain_words(lines[right]))
    ]
    components = reference_components(positions_with_words, edges)
    assert (
        sum(
            plain_words(lines[pos]) != plain_words(lines[components[pos]])
            for pos in positions_with_words
        )
        > 30
    )

    documents, expected = [], []
    for start in range(0, len(lines), 7):
        doc_lines = lines[start : start + 7]
        retained = [
            line
            for pos, line in enumerate(doc_lines, start)
            if components.get(pos, pos) == pos
        ]
        documents.append((start, "\n".join(doc_lines)))
        expected.append(
            (start, "\n".join(retained), len(doc_lines), len(doc_lines) - len(retained))
        )
    cleaned_df = drop_repeated_lines(table(documents[::-1]))
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "n_lines", "n_removed"), expected
    )


def test_deduplicates_long_line_when_lowest_hash_words_are_replaced(spark, table):
    words_df = spark.range(1000).select("id", F.concat(F.lit("w"), "id").alias("word"))
    lowest_hash_positions = collect_column(
        words_df.orderBy(F.pmod(F.hash("word"), F.lit(1 << 32))).limit(130), "id"
    )
    line = " ".join(f"w{pos}" for pos in range(1000))
    assert get_retained_doc_ids(
        table, [line, TextGenerator().changed(line, lowest_hash_positions)]
    ) == {0}


def test_very_long_lines_match_after_few_edits_or_one_large_deletion(spark):
    def make_sequence(first, last):
        return F.sequence(F.col("id").cast("int") + first, F.lit(last))

    pairs = [
        (make_sequence(1, 200_000), make_sequence(0, 200_000)),
        (make_sequence(1, 20_000), make_sequence(0, 19_999)),
        (make_sequence(1, 3000), make_sequence(501, 3000)),
        (make_sequence(1, 3000), make_sequence(701, 3000)),
    ]
    assert spark.range(1).select(
        *(are_similar(*pair, 0.8) for pair in pairs)
    ).first() == (True, True, True, False)


def test_similarity_matches_reference_edit_distance(spark):
    rng = TextGenerator().random
    hashes = [-(1 << 31), -1, 0, 1 << 20, 1 << 30]
    pairs = []
    for _ in range(2000):
        prefix, left, right, suffix = (
            rng.choices(hashes, k=rng.randrange(8)) for _ in range(4)
        )
        pairs.append(
            (prefix + left + suffix, prefix[rng.randrange(2) :] + right + suffix)
        )
    pairs_df = spark.createDataFrame(pairs, "one array<int>, other array<int>")
    result_df = pairs_df.select(
        are_similar(F.col("one"), F.col("other"), 0.8).alias("found")
    )
    assert collect_column(result_df, "found") == [is_similar(*pair) for pair in pairs]


@pytest.mark.usefixtures("nothing_fits")
def test_handles_nulls_and_duplicate_rows_and_preserves_extra_columns(table):
    rows = [
        (None, "a b\nown"),
        (1, "a b\n\nA, B.\n"),
        (2, None),
        (3, ""),
        (4, "c\nc"),
        (4, "c\nc"),
        (5, "c"),
        (5, "d"),
    ]
    docs_df = table(rows + [(6, "e f\nE, F")] * 3000 + [(7, "again\n" * 100_000)])
    cleaned_df = drop_repeated_lines(docs_df)
    assert cleaned_df.columns == [*docs_df.columns, "n_lines", "n_removed"]
    expected = [
        (None, "own", 2, 1),
        (1, "a b\n\n", 4, 1),
        (2, None, 0, 0),
        (3, "", 0, 0),
    ]
    expected += [(4, "c", 2, 1), (4, "c", 2, 1), (5, "", 1, 1), (5, "d", 1, 0)]
    expected += [(6, "e f", 2, 1)] * 3000 + [(7, "again\n", 100_001, 99_999)]
    expected = [(*row, "extra") for row in expected]
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "n_lines", "n_removed", "lines"), expected
    )


def test_handles_empty_input_overwrites_count_columns_and_uses_no_python_udfs(table):
    docs_df = table([], "doc_id long, text string, n_removed string")
    cleaned_df = drop_repeated_lines(docs_df)
    assert (
        cleaned_df.columns == [*docs_df.columns, "n_lines"]
        and dict(cleaned_df.dtypes)["n_removed"] == "bigint"
    )
    assert cleaned_df.collect() == [] and "Python" not in physical_plan(cleaned_df)
