"""Text output formats for documents, vocabularies, topic mixtures and responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_comma_list(values: Column) -> Column:
    """Format an array as ``a,b,c``. Doubles round-trip without loss of precision."""
    return F.array_join(values.cast("array<string>"), ",")


def parse_weights(text: Column) -> Column:
    """Parse :func:`format_comma_list` output into an array of doubles. Malformed values become null."""
    return F.split(text, ",").try_cast("array<double>")


def format_corpus_line(text: Column) -> Column:
    """Format a document as a single line, replacing each run of line breaks with a space."""
    return F.regexp_replace(text, r"[\r\n]+", " ")


def format_keyed_line(key: Column, text: Column) -> Column:
    """Format a keyed document as ``7,word word``. Expects cleaned text, which contains no commas."""
    return F.format_string("%d,%s", key, format_corpus_line(text))


def format_vocabulary_line(term: Column, term_id: Column) -> Column:
    """Format a term and its id as ``(word,0)``."""
    return F.format_string("(%s,%d)", term, term_id)


def format_mixture_line(key: Column, theta: Column) -> Column:
    """Format a key and its topic mixture as ``(7,[0.5,1.7E-4])``."""
    return F.format_string("(%d,[%s])", key, format_comma_list(theta))


def format_weighted_term(term: Column, weight: Column) -> Column:
    """Format a term and its weight as ``(word,0.25)``."""
    return F.format_string("(%s,%s)", term, weight)


def format_recommendation(articleid: Column, neighbor_ids: Column) -> Column:
    """Format an article id and its neighbor ids as ``{7:3,12,9}``, or return null if there are no neighbors."""
    text = F.format_string("{%d:%s}", articleid, format_comma_list(neighbor_ids))
    return F.when(F.size(neighbor_ids) > 0, text)


def response(neighbor_ids: Column, keywords: Column) -> Column:
    """Format neighbor ids and keywords as ``3,12,9:word,word``. Either list may be empty."""
    return F.concat(format_comma_list(neighbor_ids), F.lit(":"), keywords)
