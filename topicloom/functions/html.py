"""Plain text extraction from HTML, tolerant of unclosed tags and malformed markup."""

import zlib
from functools import cache
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags that separate words. All other tags are removed without inserting a space.
BLOCK_TAGS = (
    "p",
    "br",
    "div",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "ul",
    "ol",
    "li",
    "table",
    "tr",
    "td",
    "th",
    "blockquote",
    "title",
    "nav",
    "article",
    "footer",
)

# HTML5 named entities, keyed without the '&' and ';'. Unknown entities are left unchanged.
NAMED_ENTITIES = {
    name.removesuffix(";"): text for name, text in html5.items() if name.endswith(";")
}
_ENTITY_BUCKETS = 512

# A '<' with no later '>' is literal text. Both patterns capture and preserve this trailing text
# in a single match; retrying from every '<' in it would take quadratic time.
_BLOCK_TAG = (
    rf"(?i)(?=</?(?:{'|'.join(BLOCK_TAGS)})[\s/>])"
    r"(?<!</?script|</?style)"  # skip if the inserted space would complete a script or style tag name
    r"(?:([^>]*+>)|([^>]*+))"  # the tag, or the trailing text if it is unterminated
)
_MARKUP = (
    r"(?is)<(?:!--.*?(?:-->|\z)"  # a comment
    r"|(script|style)(?=[\s/>])[^>]*+>.*?(?:</\1(?=[\s/>])[^>]*+>?|\z)"  # a script or style element
    r"|[a-z/!][^>]*+>)"  # any other tag
    r"|(<[a-z/!].*?)(?=<!--|\z)"  # trailing text, up to an unclosed comment
)
_BARE_AMPERSAND = r"\A&amp(?![a-zA-Z0-9])"
_NAMED_ENTITY = r"\A&([a-zA-Z0-9]++);"
_NUMERIC_ENTITY = r"\A&#(?:([0-9]+)|[xX]([0-9a-fA-F]+));"
_REPLACEMENT_CHARACTER = 0xFFFD

# Matches any run of whitespace except a single space, which needs no replacement.
_WHITE_SPACE = r"[\s\x{A0}](?:[\s\x{A0}]+|(?<! ))"


def html_to_text(html: Column) -> Column:
    """Convert HTML to a single line of text, removing comments, scripts, styles and tags."""
    text = _decode_entities(_strip_markup(html))
    return F.trim(F.regexp_replace(text, _WHITE_SPACE, " "))


def _strip_markup(html: Column) -> Column:
    """Remove all markup in one left-to-right pass, so that no removal can form a new tag.

    A space is inserted before each block tag. If the tag is inside a script, the space is removed with it.
    """
    return F.regexp_replace(F.regexp_replace(html, _BLOCK_TAG, "$2 $1"), _MARKUP, "$2")


def _decode_entities(text: Column) -> Column:
    """Split before every '&' and decode each piece separately, so that no entity is double-decoded."""
    return F.array_join(F.transform(F.split(text, "(?=&)"), _decode_leading_entity), "")


def _decode_leading_entity(piece: Column) -> Column:
    suffix = F.substr(piece, F.instr(piece, ";") + 1)
    decoded = F.coalesce(
        F.when(
            piece.rlike(_NUMERIC_ENTITY),
            F.concat(_decode_numeric_entity(piece), suffix),
        ),
        F.concat(
            _lookup_named_entity(F.regexp_extract(piece, _NAMED_ENTITY, 1)), suffix
        ),
        F.regexp_replace(piece, _BARE_AMPERSAND, "&"),
    )
    return F.when(piece.startswith("&"), decoded).otherwise(piece)


def _lookup_named_entity(name: Column) -> Column:
    """Return a named entity's text, or null. Spark map lookups are linear, so the table uses small hash buckets."""
    bucket = F.split(F.lit(_build_entity_table()), "\r")[
        (F.crc32(name.cast("binary")) % _ENTITY_BUCKETS).cast("int")
    ]
    return F.try_element_at(F.str_to_map(bucket, F.lit(" "), F.lit("=")), name)


@cache
def _build_entity_table() -> str:
    """Serialize ``name=text`` pairs by hash bucket. No entity decodes to the space or carriage return delimiters."""
    buckets = [[] for _ in range(_ENTITY_BUCKETS)]
    for name, text in NAMED_ENTITIES.items():
        buckets[zlib.crc32(name.encode()) % _ENTITY_BUCKETS].append(f"{name}={text}")
    return "\r".join(map(" ".join, buckets))


def _decode_numeric_entity(piece: Column) -> Column:
    """Decode a leading numeric entity, returning U+FFFD for an invalid code point."""
    decimal = F.regexp_extract(piece, r"\A&#0*([0-9]{1,7});", 1)
    hexadecimal = F.conv(
        F.regexp_extract(piece, r"\A&#[xX]0*([0-9a-fA-F]{1,6});", 1), 16, 10
    )
    code_point = F.coalesce(hexadecimal, decimal).try_cast("int")
    is_valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
    code_point = F.when(is_valid, code_point).otherwise(_REPLACEMENT_CHARACTER)
    # Prepend a byte order mark so the decoder does not strip an encoded U+FEFF.
    return F.decode(F.unhex(F.format_string("0000FEFF%08X", code_point)), "UTF-32")
