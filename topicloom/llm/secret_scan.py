"""Detect credentials in text with regex patterns and a randomness score, using only Spark SQL."""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.once import let
from topicloom.llm.ranks import hash_to_unit_interval

SECRET_KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 8
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_HEX_PATTERN = "[0-9a-f]{32,}"

# Covers hexadecimal, base32, and standard and URL-safe base64. Identifiers use the same characters.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_NUM_ASCII_CODES = 128
_SMOOTHING = 0.5

# Common source code words, used to generate realistic identifiers even from a prose-only corpus.
_CODE_WORDS = (
    "abstract account adapter application array buffer builder cache callback check client column config "
    "connection context controller count create data default delete directory error event exception factory "
    "file format function get handler http index input item java json key length list load manager max message "
    "method model name node number object option output path pool provider proxy query request response result "
    "row server service session set size source status stream string system table test thread time type "
    "update user utils value version view window with worker write"
).split()


def _array_sum(numbers: Column, data_type: str = "int") -> Column:
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def _cumulative_sums(numbers: Column, block_size: int = 128) -> Column:
    """Return inclusive prefix sums. Precomputed block sums keep this fast for texts with many matches."""

    def compute_from_block_sums(values: Column, block_sums: Column) -> Column:
        def prefix_sum_at(_: Column, index: Column) -> Column:
            full_blocks = F.floor(index / block_size).cast("int")
            offset = index % block_size
            return _array_sum(F.slice(block_sums, 1, full_blocks)) + _array_sum(
                F.slice(values, index - offset + 1, offset + 1)
            )

        return F.transform(values, prefix_sum_at)

    def compute_prefix_sums(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(block_size))
        block_sums = F.transform(
            starts, lambda start: _array_sum(F.slice(values, start, block_size))
        )
        return let(block_sums, lambda sums: compute_from_block_sums(values, sums))

    return let(numbers, compute_prefix_sums)


def _encode_char_bigrams(token: Column) -> Column:
    """Encode each character bigram of an ASCII string as an integer."""
    return let(
        F.transform(F.split(token, ""), lambda character: F.ascii(character)),
        lambda codes: F.transform(
            F.slice(codes, 2, F.size(codes)),
            lambda code, i: codes[i] * _NUM_ASCII_CODES + code,
        ),
    )


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of character transitions in random strings versus identifiers."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Train one Markov chain per label on ``(sample, is_random)`` rows. Rows with a null are ignored.

        Only transition counts are collected to the driver, at most two per bigram.
        """
        tokens = F.explode(
            F.regexp_extract_all("sample", F.lit(f"[{_ALPHABET}]{{2,}}"), 0)
        )
        bigrams = samples.select("is_random", tokens.alias("run")).select(
            "is_random", F.explode(_encode_char_bigrams(F.col("run"))).alias("step")
        )
        counts = {
            (label, bigram): count
            for label, bigram, count in bigrams.groupBy(*bigrams.columns)
            .count()
            .collect()
        }
        ratios = [0.0] * _NUM_ASCII_CODES**2
        for prev_char in _ALPHABET:
            row_bigrams = [
                ord(prev_char) * _NUM_ASCII_CODES + ord(next_char)
                for next_char in _ALPHABET
            ]
            for label, sign in ((True, 1), (False, -1)):
                smoothed_counts = [
                    counts.get((label, bigram), 0) + _SMOOTHING
                    for bigram in row_bigrams
                ]
                total = sum(smoothed_counts)
                for bigram, count in zip(row_bigrams, smoothed_counts):
                    ratios[bigram] += sign * math.log(count / total)
        return cls(tuple(ratios))

    def score(self, token: Column) -> Column:
        """Return an ASCII string's mean log-likelihood ratio per transition. Positive means likely random."""
        lookup = F.split(
            F.lit(",".join(f"{ratio:.4g}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        ratios = F.transform(_encode_char_bigrams(token), lambda bigram: lookup[bigram])
        return F.try_divide(_array_sum(ratios, "double"), F.length(token) - 1)


def generate_labelled_samples(
    documents: DataFrame, max_documents: int = 1000, max_samples: int = 60_000
) -> DataFrame:
    """Generate synthetic ``(sample, is_random)`` training rows for when no labelled data is available.

    Returns at most ``max_samples`` rows. Half are identifiers in common naming styles, built from source
    code words and words sampled from the full text of at most ``max_documents`` documents. The other half
    are random strings derived from hashes, in common key encodings.
    """
    sample_key = hash_to_unit_interval(F.xxhash64("doc_id", "text"))
    candidate_docs = documents.filter(
        sample_key * documents.count() < 2 * max_documents
    )
    words = F.regexp_extract_all("text", F.lit(r"(?U)\b[a-z]{2,16}\b"), 0)
    sampled_docs = (
        candidate_docs.select(sample_key.alias("draw"), words.alias("words"))
        .orderBy("draw")
        .limit(max_documents)
    )
    seed_words = sampled_docs.select(
        "draw", F.posexplode("words").alias("place", "word")
    )
    seed_words = seed_words.orderBy(F.xxhash64("draw", "place")).limit(max_samples // 2)

    def choose_by_hash(options: list[Column] | Column, salt: int) -> Column:
        options = F.array(*options) if isinstance(options, list) else options
        return options[F.pmod(F.hash(F.lit(salt), "draw", "place"), F.size(options))]

    prefix, suffix = (
        choose_by_hash(F.split(F.lit(" ".join(_CODE_WORDS)), " "), salt)
        for salt in (1, 2)
    )
    name = F.concat_ws(" ", prefix, "word", suffix)
    number = F.pmod(F.hash("draw", "place"), F.lit(2100)).cast("string")
    identifiers = [
        F.translate(name, " ", separator) for separator in ("_", "-", "/", "")
    ]
    identifiers += [
        F.translate(F.initcap(name), " ", ""),
        F.upper(identifiers[0]),
        F.concat_ws("_", identifiers[0], number),
    ]

    hex_digest = F.sha2(F.concat_ws(":", "draw", "place"), 384)
    base64 = F.base64(F.unhex(hex_digest))
    alnum = F.translate(base64, "+/", "")
    keys = [
        hex_digest,
        F.upper(hex_digest),
        base64,
        F.translate(base64, "+/", "-_"),
        F.upper(alnum),
        F.lower(alnum),
    ]
    samples = F.stack(
        F.lit(2),
        choose_by_hash(identifiers, 3),
        F.lit(False),
        choose_by_hash(keys, 4),
        F.lit(True),
    )
    return seed_words.select(samples.alias("sample", "is_random"))


def _find_secret_spans(
    text: Column, kind: str, pattern: str, secret_length: Callable[[Column], Column]
) -> Column:
    """Return the span of the secret at the end of each match, dropping matches with a null ``secret_length``."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _cumulative_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )

        def build_span(match: Column, end: Column) -> Column:
            start = end - secret_length(match)
            return F.struct(
                start.alias("start"),
                F.lit(SECRET_KINDS.index(kind)).alias("kind"),
                end.alias("end"),
            )

        spans = F.filter(
            F.zip_with(matches, ends, build_span),
            lambda span: span["start"].isNotNull(),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_length: int = 20,
    min_score: float = 0.5,
    with_names: bool = False,
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` spans in code points, sorted by start and then kind.

    - ``assign``: a value of 8 or more characters assigned to a password, secret, token or API key.
      The span covers the value, or starts at the name if ``with_names`` is set;
    - ``access``: ``AKIA`` followed by uppercase letters and digits, 16 or more characters in total;
    - ``hex``: 32 or more lowercase hexadecimal digits;
    - ``random``: a run of at least ``min_length`` key characters that the model scores above ``min_score``.

    Spans of the same kind never overlap, but one secret may match several kinds. Each text is scanned
    in full and independently, without a shuffle, so ids and duplicates have no effect. Null or empty
    text gives an empty array, and empty input gives empty output. An existing ``secrets`` column is
    overwritten. Time and memory grow roughly linearly with text length.
    """

    def assigned_secret_length(match: Column) -> Column:
        length = F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 1))
        return F.when(
            length >= _MIN_ASSIGNED_VALUE_LENGTH,
            F.length(match) if with_names else length,
        )

    def random_secret_length(match: Column) -> Column:
        return F.when(model.score(match) > min_score, F.length(match))

    def decode_kind(span: Column) -> Column:
        kind = F.lit(list(SECRET_KINDS))[span["kind"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    text = F.coalesce("text", F.lit(""))
    spans = F.concat(
        _find_secret_spans(text, "assign", _ASSIGNMENT_PATTERN, assigned_secret_length),
        _find_secret_spans(text, "access", _ACCESS_KEY_PATTERN, F.length),
        _find_secret_spans(text, "hex", _HEX_PATTERN, F.length),
        _find_secret_spans(
            text, "random", f"[{_ALPHABET}]{{{min_length},}}", random_secret_length
        ),
    )
    return documents.withColumn(
        "secrets", F.transform(F.sort_array(spans), decode_kind)
    )
