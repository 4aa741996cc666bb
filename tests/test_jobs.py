"""Tests for job outputs and rerun behavior."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_column
from tests.sample import TOPIC_WORDS
from topicloom.jobs import corpus, indexing, rebuild, recommending
from topicloom.operators.inference import Scorer
from topicloom.operators.recommendation import Recommender
from topicloom.operators.segmentation import already_segmented
from topicloom.operators.training import TrainingOptions
from topicloom.sources.buckets import BucketedTable
from topicloom.sources.files import VersionedFolder
from topicloom.sources.lines import (
    parse_mixture_lines,
    read_lines,
    read_vocabulary_file,
)
from topicloom.sources.models import load_model, save_model
from topicloom.sources.parts import PartedFolder
from topicloom.sources.tables import FolderTable


def test_vocabulary_round_trip(spark, inputs, output):
    vocabulary_df = corpus.write_vocabulary(inputs.corpus(), inputs.tokenizer(), output)
    assert "a,b" in collect_column(vocabulary_df, "term")
    assert_rows_equal(
        read_vocabulary_file(spark, output), vocabulary_df.drop("term_count").collect()
    )


def test_mixture_lines_round_trip_after_rerun(spark, inputs, output):
    scored_df = inputs.scorer().with_mixtures(inputs.history())
    for _ in range(2):
        indexing.write_mixture_lines(scored_df, output)
    stored_df = parse_mixture_lines(read_lines(spark, output), 20)
    assert_rows_equal(
        stored_df.select("articleid", "theta"),
        scored_df.select("articleid", "theta").collect(),
    )


def test_index_missing_preserves_existing_mixtures_and_is_idempotent(
    spark, inputs, output
):
    index = FolderTable(spark, output)
    index.replace(inputs.archive())
    args = inputs.read("articles"), inputs.segmenter(), inputs.scorer(), index
    inserted_rows = indexing.index_missing(*args).collect()
    assert inserted_rows and indexing.index_missing(*args).isEmpty()
    assert_rows_equal(index.read(), inputs.archive().collect() + inserted_rows)


@pytest.mark.parametrize(
    "kind",
    [FolderTable, partial(BucketedTable, key="articleid")],
    ids=["folder", "buckets"],
)
def test_upsert_mixtures_is_idempotent(spark, inputs, output, kind):
    archive = kind(spark, output)
    indexing.compact_mixture_lines(inputs.read("mixture_lines"), 20, archive)
    first_run_df = indexing.upsert_mixtures(inputs.read("query_points"), 20, archive)
    merged_df = archive.read()
    rerun_df = indexing.upsert_mixtures(inputs.read("query_points"), 20, archive)
    assert set(collect_column(first_run_df, "outcome")) == {
        "inserted",
        "updated",
    } and set(collect_column(rerun_df, "outcome")) == {"updated"}
    assert merged_df.columns == ["articleid", "appid", "theta"]
    assert_rows_equal(spark.read.parquet(*archive.paths()), merged_df.collect())


def test_single_row_upsert_rewrites_one_bucket_and_interrupted_upsert_commits_nothing(
    spark, inputs, output, monkeypatch
):
    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    archive = BucketedTable(spark, output, "articleid")
    single_row_df = inputs.read("query_points").filter("query_id = 1")
    indexing.compact_mixture_lines(inputs.read("mixture_lines"), 20, archive)
    paths_before = archive.paths()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartedFolder, "write_listing", raise_interrupt)
        indexing.upsert_mixtures(inputs.read("query_points"), 20, archive)
    assert archive.paths() == paths_before

    indexing.upsert_mixtures(
        single_row_df.withColumn("articleid", F.col("articleid").cast("int")),
        20,
        archive,
    )
    assert (
        len(paths_before) == len(archive.paths()) == 16
        and len(set(archive.paths()) - set(paths_before)) == 1
    )
    expected_df = (
        inputs.archive()
        .filter("articleid != 286")
        .union(single_row_df.drop("query_id"))
    )
    assert_rows_equal(archive.read(), expected_df.collect())
    with pytest.raises(ValueError, match="other buckets"):
        archive.buckets_of(single_row_df).replace(expected_df)


def test_bucketed_table_append_is_idempotent_per_batch_name(spark, output):
    table = BucketedTable(spark, output, "id")
    for batch_df, name in (
        (spark.range(3), "first"),
        (spark.range(2), "second"),
        (spark.range(2), "second"),
    ):
        table.append(batch_df, name)
    assert sorted(collect_column(table.read(), "id")) == [0, 0, 1, 1, 2]


def test_han_model_rejects_unsegmented_text(spark, inputs, output):
    save_model(inputs.model(), VersionedFolder(spark, output))
    scorer = Scorer(load_model(VersionedFolder(spark, output)))
    articles_df = inputs.read("articles")
    with pytest.raises(ValueError, match="needs segmented text"):
        indexing.compute_article_mixtures(articles_df, None, scorer)
    assert indexing.compute_article_mixtures(
        articles_df, already_segmented, scorer
    ).count()


def test_empty_archive_returns_keywords_without_recommendation(spark, inputs):
    recommender = Recommender(
        inputs.segmenter(), inputs.scorer(), inputs.archive().filter("false")
    )
    request_df = recommending.create_single_request_df(
        spark, 1, TOPIC_WORDS[9][0] * 3 + TOPIC_WORDS[1][0]
    )
    assert collect_column(
        recommender.recommendations(request_df), "recommendation"
    ) == [None]
    responses_df = recommender.responses(request_df, inputs.read("topic_keywords"))
    assert collect_column(responses_df, "response") == [
        ":" + ",".join(TOPIC_WORDS[9][:5])
    ]


def test_rebuild_reruns_only_stages_with_changed_inputs(inputs, tmp_path, monkeypatch):
    tables = map(inputs.read, ["train_data", "articles", "article_requests", "lexicon"])
    options = TrainingOptions(topic_count=3, iterations=1)
    pipeline = rebuild.RebuildPipeline(
        *tables, inputs.tokenizer(), options, str(tmp_path)
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(rebuild, "Recommender", None)
        pipeline.run()

    def run(current_pipeline):
        markers_before = set(tmp_path.rglob("*.done"))
        results = sorted(current_pipeline.run().collect())
        return results, {
            marker.parent.name
            for marker in set(tmp_path.rglob("*.done")) - markers_before
        }

    initial_results, rebuilt_stages = run(pipeline)
    assert rebuilt_stages == {"recommendations"} and run(pipeline) == (
        initial_results,
        set(),
    )

    pipeline = replace(pipeline, requests=pipeline.requests.filter("request_id > 3"))
    assert run(pipeline) == (
        [row for row in initial_results if row.request_id > 3],
        {"recommendations"},
    )

    pipeline = replace(pipeline, articles=pipeline.articles.filter("articleid > 300"))
    results, rebuilt_stages = run(pipeline)
    assert rebuilt_stages == {"keyed_corpus", "mixtures", "recommendations"}
    assert min(row.neighbor_id for row in results) > 300

    retrained_results, rebuilt_stages = run(
        replace(pipeline, options=replace(options, topic_count=7))
    )
    assert rebuilt_stages == {
        "model",
        "topic_terms",
        "topic_keywords",
        "mixtures",
        "recommendations",
    }
    assert retrained_results != results and len(list(tmp_path.glob("by_model/*"))) == 2
