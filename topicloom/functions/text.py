"""Text cleaning and tokenization."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed during cleaning: Unicode punctuation and symbols, and optionally ASCII letters.
_PUNCTUATION_AND_SYMBOLS = r"\p{P}\p{S}"
_ASCII_LETTERS = "a-zA-Z"

# A space-delimited token, excluding leading and trailing characters up to U+0020.
_WORD = r"[^\x00-\x20](?:[^ ]*[^\x00-\x20])?"
_TRIMMED_TEXT = r"(?s)[^\x00-\x20](?:.*[^\x00-\x20])?"


class TermRule(Enum):
    """Minimum length rule that a word must meet to count as a term."""

    CHARACTERS = "characters"
    BYTES = "bytes"

    def accepts(self, word: Column) -> Column:
        """Check that ``word`` has at least two characters (``CHARACTERS``) or five UTF-8 bytes (``BYTES``)."""
        return (
            F.length(word) > 1
            if self is TermRule.CHARACTERS
            else F.octet_length(word) > 4
        )


def clean_text(text: Column, keep_letters: bool = False) -> Column:
    """Remove CRLF pairs, punctuation, symbols and ASCII letters (unless ``keep_letters``), then collapse spaces.

    In Han text, ASCII letters are mostly leftover markup. The result is not trimmed or case-folded.
    """
    chars_to_remove = _PUNCTUATION_AND_SYMBOLS + (
        "" if keep_letters else _ASCII_LETTERS
    )
    stripped = F.regexp_replace(
        F.replace(text, F.lit("\r\n")), f"[{chars_to_remove}]+", ""
    )
    return F.regexp_replace(stripped, "  +", " ")


def controls_to_spaces(text: Column) -> Column:
    """Replace tabs, line breaks and other control characters with spaces so they delimit words."""
    return F.regexp_replace(text, r"[\x00-\x1F]", " ")


def trim_controls(text: Column) -> Column:
    """Remove all characters up to U+0020 from both ends."""
    return F.regexp_extract(text, _TRIMMED_TEXT, 0)


def split_words(text: Column) -> Column:
    """Split text on spaces into non-empty tokens, each trimmed as in :func:`trim_controls`."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)
