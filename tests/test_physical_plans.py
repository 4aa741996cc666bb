"""Tests for the physical plan properties required to scale to large inputs."""

import re

import pytest

from tests.compare import physical_plan
from topicloom.cluster import broadcast_if_small
from topicloom.limits import BROADCAST_BYTES, BROADCAST_ROWS, MODEL_WEIGHTS
from topicloom.operators.recommendation import score_articles
from topicloom.plans import mixtures, neighbors, reading, terms, text, topics, zorder


def test_article_scoring_avoids_shuffle_and_evaluates_each_udf_once(inputs):
    scored_df = score_articles(
        inputs.read("articles"), inputs.segmenter(), inputs.scorer()
    )
    plan = physical_plan(scored_df.filter("known_tokens > 0"))
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 2


def test_archive_parses_once_and_partially_aggregates_before_single_shuffle(inputs):
    plan = physical_plan(inputs.archive())
    assert plan.count("ArrowEvalPython") == plan.count("Exchange") == 1
    assert "partial_max_by" in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample):
    plan = physical_plan(text.extract_article_text(spark, sample.folder))
    assert "PushedFilters: [IsNotNull(content)]" in plan
    assert "ReadSchema: struct<articleid:bigint,content:string>" in plan


@pytest.mark.parametrize(
    ("limit", "size"), [(BROADCAST_ROWS, 100), (BROADCAST_BYTES, 3000)]
)
def test_table_is_broadcast_only_within_row_and_byte_limits(
    inputs, configure, limit, size
):
    def get_join_plan():
        return physical_plan(
            inputs.vocabulary().join(broadcast_if_small(inputs.vocabulary()), "term")
        )

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "BroadcastHashJoin" in get_join_plan()
    configure(limit.key, size)
    assert "BroadcastHashJoin" not in get_join_plan()


def test_keywords_are_broadcast_only_within_limits(spark, sample, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "BroadcastHashJoin" in physical_plan(
        mixtures.topic_keyword_lookup(spark, sample.folder)
    )
    configure(BROADCAST_BYTES.key, 100)
    assert "BroadcastHashJoin" not in physical_plan(
        mixtures.topic_keyword_lookup(spark, sample.folder)
    )


def test_topics_are_compared_on_executors_regardless_of_model_limits(
    spark, sample, configure
):
    configure(MODEL_WEIGHTS.key, 1)
    assert "FlatMapGroupsInArrow" in physical_plan(
        topics.nearest_topics(spark, sample.folder)
    )


def test_top_articles_are_limited_before_shuffle(spark, sample):
    plan = physical_plan(mixtures.top_articles_per_topic(spark, sample.folder))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        text.extract_article_text,
        text.clean_documents,
        terms.tokenize_corpus,
        terms.term_counts_by_bytes,
    ],
)
def test_basic_text_processing_avoids_python_udfs(spark, sample, query):
    assert not re.search("Python|InArrow", physical_plan(query(spark, sample.folder)))


@pytest.mark.usefixtures("nothing_fits", "many_partitions")
@pytest.mark.parametrize(
    "query",
    [
        reading.number_corpus_lines,
        terms.full_vocabulary,
        neighbors.rank_archive_by_distance,
        neighbors.knn_join_exact,
        zorder.zorder_candidates,
        zorder.knn_join_zorder,
    ],
)
def test_plans_avoid_cross_joins_and_single_partition_stages(
    spark, sample, query, monkeypatch
):
    dataframe_cls, plans = type(spark.range(0)), []
    checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(physical_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    plans.append(physical_plan(query(spark, sample.folder)))
    assert len(plans) > 1
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython", "\n".join(plans)
    )
