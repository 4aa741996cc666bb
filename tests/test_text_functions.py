"""Tests for HTML extraction, text cleaning and tokenization. The malformed markup is synthetic."""

import random
import re
import time
from html.entities import html5

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from topicloom.functions.html import html_to_text
from topicloom.functions.text import TermRule, clean_text, split_words
from topicloom.plans.text import ARTICLE_TEXT_SQL


def evaluate(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


TAGS = {
    None: None,
    "": "",
    '<p>a<b>b</b><br>c<script>x="</p>"</script>': "ab c",
    "a<BR/>b<H6\nid=x>c<pre>d<h7>e": "a b cde",
    "a<!-- <p> <script> -->b": "ab",
    "a<script>'<!--'</SCRIPT >b<style>p{}</style>c": "abc",
    "a<script>'</style>' b": "a",
    "a<!-- never closed <p>b": "a",
    "a<scripture>b<script<br>c": "abc",
    "a<i title='<!--'>b-->c": "ab-->c",
    "a<i title='<p>'>b": "a'>b",
    "<<b>p>": "<p>",
    "1 < 2 > 0 <3": "1 < 2 > 0 <3",
    "a<p b<script c": "a<p b<script c",
    "a<b c<!-- d": "a<b c",
    "<!DOCTYPE html><title>t</title>x": "t x",
    " a\r\n\t\xa0 b　[b]\\r\\n ": "a b　[b]\\r\\n",
}

ENTITIES = {
    "&amp;&lt;&gt;&quot;&copy;&middot;a&nbsp;b": '&<>"©·a b',
    "&amp;lt; &amp;#65; &#38;amp; &&#108;t;": "&lt; &#65; &amp; &lt;",
    "&ampere; &amp2 &ampé &amp": "&ampere; &amp2 &é &",
    "a &amp b &lt c": "a & b &lt c",
    "&#65;&#x41;&#X0041;&#128512;&#x20000;&#xFEFF;": "AAA😀𠀀﻿",
    "&#0;&#xD800;&#1114112;&#99999999999999999999;": "�" * 4,
    "&zq7; &#; &#x; &": "&zq7; &#; &#x; &",
    "&lt;p&gt;a&#10;&#160;b": "<p>a b",
    "caf&eacute;; &Eacute;&EACUTE; &mdash &amp;mdash; &AMP;mdash;": "café; É&EACUTE; &mdash &mdash; &mdash;",
}

STANDARD_ENTITIES = {
    f"a&{name}b;": re.sub("[\t\n\xa0]", " ", f"a{text}b;")
    for name, text in html5.items()
    if ";" in name
}


@pytest.mark.parametrize(
    "cases",
    [TAGS, ENTITIES, STANDARD_ENTITIES],
    ids=["tags", "entities", "standard entities"],
)
def test_html_to_text(spark, cases):
    assert evaluate(spark, html_to_text, cases) == cases


def test_html_to_text_matches_reference_sql_on_random_markup(spark):
    fragments = [
        *"<<>>/! \n\xa0&;p词",
        "<p",
        "<BR>",
        "<b>",
        "<!--",
        "-->",
        "&amp",
        "&lt;",
        "&#x4E00;",
        "&#38;",
    ]
    fragments += ["<script", "<script>", "</script>", "<style>", "</STYLE >"]
    rng = random.Random(0)
    pages = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(5000)]
    with duckdb.connect() as conn:
        conn.register(
            "articles", pa.table({"articleid": range(len(pages)), "content": pages})
        )
        expected = {
            pages[article_id]: text
            for article_id, text in conn.execute(ARTICLE_TEXT_SQL).fetchall()
        }
    assert evaluate(spark, html_to_text, pages) == expected


def test_long_unclosed_markup_takes_linear_time(spark):
    pages = {"<p a" * 200_000: "<p a" * 200_000, "x<script>" + "y<" * 500_000: "x"}
    start_time = time.monotonic()
    assert evaluate(spark, html_to_text, pages) == pages
    assert time.monotonic() - start_time < 20


def test_clean_text_removes_characters_without_adding_spaces_or_trimming(spark):
    text = " 可可 ， café 10%-12%😀 a\r\nb\n\t。"
    assert evaluate(spark, clean_text, [text, None]) == {
        text: " 可可 é 1012 \n\t",
        None: None,
    }
    with_letters = evaluate(
        spark, lambda column: clean_text(column, keep_letters=True), [text]
    )
    assert with_letters == {text: " 可可 café 1012 ab\n\t"}


def test_split_words_splits_only_on_spaces_and_trims_only_control_characters(spark):
    text = "\ta\x01  b\tc \n d\xa0e 　 𠀀"
    assert evaluate(spark, split_words, [text]) == {
        text: ["a", "b\tc", "d\xa0e", "　", "𠀀"]
    }


@pytest.mark.parametrize(
    ("rule", "accepted"),
    [
        (TermRule.CHARACTERS, ["可可", "ab", "abcd", "abcde"]),
        (TermRule.BYTES, ["可可", "abcde"]),
    ],
)
def test_term_rules(spark, rule, accepted):
    results = evaluate(spark, rule.accepts, ["茶", "𠀀", "可可", "ab", "abcd", "abcde"])
    assert [word for word, is_accepted in results.items() if is_accepted] == accepted
