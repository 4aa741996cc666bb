"""Edit similarity between arrays of 32-bit word hashes, as column expressions."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicloom.functions.once import let

# The built-in distance compares characters, which hold 20 bits. A link must hold for both ends of the hashes.
_SYMBOL_BITS = 20
_SYMBOL_SHIFTS = (0, 32 - _SYMBOL_BITS)

_PIECE_WORDS = 512


def allowed_edits(words: Column, similarity: float) -> Column:
    """How many edits two texts may be apart, if the longer has so many words."""
    return F.floor(words * (1 - similarity) + 1e-9).cast("int")


def parity_signature(word: Column, longs: int) -> Column:
    """Aggregates bits of which every word flips one, so that an edit changes at most two."""
    part = F.pmod(F.shiftright(word, 6), F.lit(longs))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), word)
    return F.array(
        *(
            F.bit_xor(F.when(part == number, bit).otherwise(0))
            for number in range(longs)
        )
    )


def may_be_similar(one: Column, other: Column, similarity: float, longs: int) -> Column:
    """False if two structs of a text's ``length`` and :func:`parity` prove too many edits."""
    allowed = allowed_edits(F.greatest(one["length"], other["length"]), similarity)
    excess = F.abs(one["length"] - other["length"])
    flipped = sum(
        (
            F.bit_count(one["parity"][at].bitwiseXOR(other["parity"][at]))
            for at in range(longs)
        ),
        excess,
    )
    return (excess <= allowed) & (flipped <= 2 * allowed)


def are_similar(one: Column, other: Column, similarity: float) -> Column:
    """Whether the edit distance is at most ``1 - similarity`` of the longer array.

    Only what lies between the common start and end is aligned, and only if cheap bounds leave it open.
    """
    allowed = allowed_edits(F.greatest(F.size(one), F.size(other)), similarity)

    def are_close(middles: Column) -> Column:
        first, second = middles[0], middles[1]
        spellings = (
            F.array(_encode_as_string(first, shift), _encode_as_string(second, shift))
            for shift in _SYMBOL_SHIFTS
        )
        aligned = (
            let(both, lambda both: _within_edit_distance(both[0], both[1], allowed))
            for both in spellings
        )
        return (_hamming_distance(first, second) <= allowed) | reduce(and_, aligned)

    may_be_close = _missing_words_within_limit(one, other, allowed)
    middles = let(
        _strip_prefix_and_reverse(F.array(one, other)), _strip_prefix_and_reverse
    )
    return (_hamming_distance(one, other) <= allowed) | (
        may_be_close & let(middles, are_close)
    )


def _missing_words_within_limit(one: Column, other: Column, allowed: Column) -> Column:
    """Whether few enough places of one array hold a word that the other lacks. Each takes an edit."""

    def with_word(places: Column, word: Column) -> Column:
        return F.when(places > allowed, places).otherwise(
            places + F.size(one) - F.size(F.array_remove(one, word))
        )

    return F.aggregate(F.array_except(one, other), F.lit(0), with_word) <= allowed


def _elementwise_equal(one: Column, other: Column) -> Column:
    return F.zip_with(one, other, lambda mine, theirs: mine.eqNullSafe(theirs))


def _hamming_distance(one: Column, other: Column) -> Column:
    """In how many places two arrays differ, which is at least their edit distance."""
    return F.size(F.array_remove(_elementwise_equal(one, other), True))


def _strip_prefix_and_reverse(both: Column) -> Column:
    """Two arrays without their common start, back to front."""
    start = F.array_position(
        F.array_append(_elementwise_equal(both[0], both[1]), False), False
    ).cast("int")
    return let(
        start,
        lambda start: F.transform(
            both, lambda words: F.reverse(F.slice(words, start, F.size(words)))
        ),
    )


def _encode_as_string(words: Column, shift: int) -> Column:
    """A string with one character for each word."""

    def code(word: Column) -> Column:
        return F.lpad(
            F.hex(
                F.shiftright(word, shift).bitwiseAND((1 << _SYMBOL_BITS) - 1) + 0x10000
            ),
            8,
            "0",
        )

    return F.decode(F.unhex(F.array_join(F.transform(words, code), "")), "UTF-32")


def _within_edit_distance(one: Column, other: Column, allowed: Column) -> Column:
    longer = F.greatest(F.length(one), F.length(other))

    def with_piece(edits: Column, start: Column) -> Column:
        return edits + F.levenshtein(
            F.substring(one, start, _PIECE_WORDS),
            F.substring(other, start, _PIECE_WORDS),
        )

    # The full distance takes quadratic time. For long strings, its sum over pieces is a fast upper bound.
    piecewise = F.aggregate(
        F.sequence(F.lit(1), longer, F.lit(_PIECE_WORDS)), F.lit(0), with_piece
    )
    surely_close = (longer > _PIECE_WORDS) & (piecewise <= allowed)
    return surely_close | (F.call_function("levenshtein", one, other, allowed) >= 0)
