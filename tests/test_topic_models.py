import logging
from dataclasses import replace
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from tests import brute_force
from tests.compare import assert_rows_equal, collect_column, physical_plan
from topicloom.functions.text import TermRule
from topicloom.kernels.variational import compute_term_factors, digamma, topic_masses
from topicloom.limits import COLLECT_BYTES, MODEL_TERMS, MODEL_WEIGHTS
from topicloom.model import Parameters
from topicloom.operators import em, online
from topicloom.operators.inference import Scorer
from topicloom.operators.partial_sums import (
    PARTIAL_SCHEMA,
    PARTIAL_TYPES,
    sum_partials,
    to_partial_rows,
)
from topicloom.operators.terms import Tokenizer
from topicloom.operators.training import TrainingOptions, build_corpus, fit_model
from topicloom.sources.files import VersionedFolder
from topicloom.sources.models import load_model, read_mllib_topics, save_model

RANDOM = np.random.default_rng(3)
COUNTS = RANDOM.poisson(
    RANDOM.gamma(0.2, 4, (60, 40)) * (np.arange(60) % 10 > 0)[:, None]
)
COUNTS[1, 0] = 70_000
START = RANDOM.gamma(1, 1, (40, 3))
SPARSE_ROWS = [(np.flatnonzero(row).tolist(), row[row > 0].tolist()) for row in COUNTS]


@pytest.fixture
def vectors(spark):
    return spark.createDataFrame(
        SPARSE_ROWS, "term_ids array<int>, term_counts array<bigint>"
    ).coalesce(3)


@pytest.fixture
def features(spark):
    rows = [(Vectors.dense(row),) for row in COUNTS[2:10].astype(float)]
    return spark.createDataFrame(rows, ["features"]).coalesce(1)


def dense_result(iterations):
    *_, (weights, _, _) = islice(brute_force.em_iterations(COUNTS, START), iterations)
    return pytest.approx(weights)


def fail_on_fourth_call(monkeypatch, module, name):
    original, calls = getattr(module, name), []

    def failing_wrapper(*args):
        calls.append(None)
        if len(calls) == 4:
            raise KeyboardInterrupt
        return original(*args)

    monkeypatch.setattr(module, name, failing_wrapper)
    return calls


def test_digamma():
    values = np.array([1e-9, 0.05, 1, 2.5, 7, 1e9])
    assert digamma(values) == pytest.approx(
        [brute_force.digamma(x) for x in values], rel=1e-12
    )
    assert digamma(np.ones(1))[0] == pytest.approx(-np.euler_gamma, abs=1e-13)


def test_inference_is_bitwise_identical_across_batch_sizes():
    term_ids, counts = map(pa.array, zip(*SPARSE_ROWS))
    model = compute_term_factors(
        np.random.default_rng(0).gamma(0.3, 5, (40, 20))
    ), np.full(20, 0.05)
    unbatched = [
        topic_masses(term_ids.take([row]), counts.take([row]), *model)
        for row in range(len(counts))
    ]
    assert np.array_equal(np.vstack(unbatched), topic_masses(term_ids, counts, *model))


def test_inference_handles_zero_weights_and_tiny_priors():
    weights = np.array([[0.0, 0.0], [5.0, 0.0], [0.0, 1e-200]])
    masses = topic_masses(
        pa.array([[0, 1, 2]]),
        pa.array([[1, 9, 1]]),
        compute_term_factors(weights),
        np.full(2, 1e-6),
    )
    assert masses.sum() == pytest.approx(11) and masses[0, 0] > 9


def test_inference_matches_spark_ml(features):
    options = {
        "k": 3,
        "maxIter": 3,
        "subsamplingRate": 1.0,
        "docConcentration": [1.5],
        "seed": 1,
    }
    fitted = LDA(optimizeDocConcentration=False, **options).fit(features)
    term_factors = compute_term_factors(fitted.topicsMatrix().toArray())
    masses = topic_masses(
        *map(pa.array, zip(*SPARSE_ROWS[2:10])), term_factors, np.full(3, 1.5)
    )
    expected = np.array(collect_column(fitted.transform(features), "topicDistribution"))
    assert masses / masses.sum(axis=1, keepdims=True) == pytest.approx(
        expected, abs=2e-3
    )


def test_partial_sums_over_collect_limit_are_merged_on_executors(spark, configure):
    configure(COLLECT_BYTES.key, 1)
    base_matrix = np.arange(300_000.0).reshape(-1, 3)

    def emit_partial_sums(batches):
        total = sum(batch["id"].to_numpy().sum() for batch in batches)
        yield pa.RecordBatch.from_pylist(
            to_partial_rows(base_matrix * total), pa.schema(PARTIAL_TYPES)
        )

    partials_df = spark.range(34, numPartitions=34).mapInArrow(
        emit_partial_sums, PARTIAL_SCHEMA
    )
    assert np.array_equal(
        sum_partials(partials_df, 34, like=base_matrix), base_matrix * sum(range(34))
    )


@pytest.mark.usefixtures("either_plan")
class TestExpectationMaximization:
    @pytest.fixture
    def method(self, tmp_path):
        return em.ExpectationMaximization(
            5, 3.5, 1.1, checkpoint_interval=2, checkpoint_folder=str(tmp_path)
        )

    def test_interrupted_run_resumes_from_last_checkpoint(
        self, method, vectors, monkeypatch
    ):
        calls = fail_on_fourth_call(monkeypatch, em, "_iterate")
        with pytest.raises(KeyboardInterrupt):
            method.fit(vectors, START)
        resumed = method.fit(vectors.repartition(5), START)
        reference_steps = list(islice(brute_force.em_iterations(COUNTS, START), 5))
        assert resumed.log_likelihoods == pytest.approx(
            [likelihood for *_, likelihood in reference_steps]
        )
        assert resumed.weights == dense_result(5)
        assert len(calls) == 4 + 3

    def test_ignores_checkpoints_from_different_input(self, method, vectors):
        method.fit(vectors.limit(20), START)
        assert method.fit(vectors, START).weights == dense_result(5)

    def test_recovers_from_lost_cache_blocks_and_task_failures(
        self, spark, vectors, monkeypatch
    ):
        def fail_first_attempt(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made-up failure")

        def iterate_with_faults(*args, iterate=em._iterate):
            jsc = spark.sparkContext._jsc
            for rdd_id in jsc.getPersistentRDDs():
                jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
            return (state_df := iterate(*args)).mapInArrow(
                fail_first_attempt, state_df.schema
            )

        monkeypatch.setattr(em, "_iterate", iterate_with_faults)
        fitted = em.ExpectationMaximization(3, 3.5, 1.1).fit(vectors, START)
        assert fitted.weights == dense_result(3)


@pytest.mark.usefixtures("nothing_fits")
def test_em_iteration_shuffles_and_returns_masses_but_not_counts(
    spark, vectors, monkeypatch
):
    plans, iterate = [], em._iterate

    def iterate_spy(blocks_df, *args):
        plans.append(physical_plan(blocks_df).partition("InMemoryRelation")[0])
        assert "counts" not in (state_df := iterate(blocks_df, *args)).columns
        return state_df

    monkeypatch.setattr(em, "_iterate", iterate_spy)
    spark.catalog.clearCache()
    fitted = em.ExpectationMaximization(2, 3.5, 1.1).fit(
        vectors, START, keep_mixtures=True
    )
    # The cached counts must feed the join directly, without a shuffle.
    assert (
        "ShuffledHashJoin" in plans[1]
        and "InMemoryTableScan" in plans[1]
        and "Exchange" not in plans[1]
    )
    assert (
        fitted.weights == dense_result(2)
        and spark._jsparkSession.sharedState().cacheManager().isEmpty()
    )
    assert sorted(collect_column(fitted.mixtures, "known_tokens")) == sorted(
        COUNTS.sum(axis=1)
    )


def test_online_training_resumes_to_same_topics_after_repartition(
    vectors, output, monkeypatch
):
    baseline = online.OnlineVariational(
        5, 0.3, 0.3, batch_fraction=0.5, seed=1, checkpoint_interval=2
    )
    expected = baseline.fit(vectors, START)
    method = replace(baseline, checkpoint_folder=output)
    calls = fail_on_fourth_call(monkeypatch, online, "_expected_counts")
    with pytest.raises(KeyboardInterrupt):
        method.fit(vectors, START)
    assert np.array_equal(method.fit(vectors.repartition(7), START), expected)
    assert len(calls) == 4 + 3


def test_online_topics_do_not_depend_on_partitioning(vectors, configure):
    method = online.OnlineVariational(5, 0.3, 0.3, batch_fraction=0.3, seed=1)
    duplicated_df = vectors.union(vectors)
    expected = method.fit(duplicated_df.coalesce(1), START)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert method.fit(duplicated_df.repartition(7), START) == pytest.approx(
        expected, rel=1e-4
    )


def test_epoch_covers_each_document_once_spreads_duplicates_and_reshuffles(spark):
    documents_df = spark.range(200).selectExpr(
        "array(int(id)) AS term_ids",
        "array(1L) AS term_counts",
        "if(id = 0, 1000L, 1L) AS copies",
    )
    method = online.OnlineVariational(8, 0.3, 0.3, batch_fraction=0.25, seed=1)
    first_epoch, second_epoch = (
        method._batches(documents_df, epoch, 0, 3).collect() for epoch in range(2)
    )
    assert sorted((row.term_ids[0], row.copies) for row in first_epoch) == [
        (0, 250)
    ] * 4 + [(i, 1) for i in range(1, 200)]
    assert sum(row in second_epoch for row in first_epoch) < 100


def test_unused_term_weights_decay_no_further_than_prior(spark):
    before = Parameters(np.array([[5.0, 5.0], [5.0, 0.01]]), np.full(2, 0.5))
    after = online.update_parameters(
        before,
        spark.sql("SELECT array(0) AS term_ids, array(1000000000L) AS term_counts"),
    )
    assert after.weights[1] == pytest.approx(
        [0.5, 0.01]
    ) and after.weights.sum() == pytest.approx(15.01)


def test_partial_sums_include_only_nonzero_terms(spark):
    def emit_partial_sums(_):
        sums = np.zeros((100_000, 20))
        sums[[7, 90_000], 3] = 1
        yield pa.RecordBatch.from_pylist(
            to_partial_rows(sums), pa.schema(PARTIAL_TYPES)
        )

    payloads = collect_column(
        spark.range(1, numPartitions=1).mapInArrow(emit_partial_sums, PARTIAL_SCHEMA),
        "sums",
    )
    assert list(map(len, payloads)) == [160, 160]


class TestTraining:
    @pytest.mark.parametrize(
        "options",
        [
            {"method": "gibbs"},
            {"doc_concentration": 1},
            {"topic_concentration": 0.5},
            {"method": "online", "doc_concentration": 0},
            {"topic_count": 1},
            {"iterations": 0},
            {"vocabulary_size": 0},
        ],
    )
    def test_rejects_invalid_options(self, options):
        with pytest.raises(ValueError):
            TrainingOptions(**options)

    def test_default_concentrations(self):
        assert TrainingOptions(method="EM").concentrations == (3.5, 1.1)
        assert TrainingOptions(method="Online").concentrations == (0.05, 0.05)

    def test_rejects_empty_vocabulary(self, spark):
        corpus = build_corpus(
            spark.createDataFrame([("a b",)], "text string"), Tokenizer()
        )
        with pytest.raises(ValueError, match="empty vocabulary"):
            fit_model(corpus, TrainingOptions())

    @pytest.mark.parametrize("method", ["em", "online"])
    def test_fit_is_deterministic_per_seed_and_releases_cache(
        self, spark, inputs, method, caplog
    ):
        spark.catalog.clearCache()
        with caplog.at_level(logging.INFO, "topicloom"):
            corpus = build_corpus(
                inputs.corpus(), inputs.tokenizer(), vocabulary_size=50
            )
        assert "250 documents, 50 vocabulary terms" in caplog.text
        baseline, same_seed, different_seed = (
            fit_model(
                corpus, TrainingOptions(3, 2, method, seed=seed)
            ).model.topics.collect()
            for seed in (1, 1, 2)
        )
        assert baseline == same_seed != different_seed
        assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


class TestStoredModels:
    @pytest.fixture
    def folder(self, spark, tmp_path):
        return VersionedFolder(spark, str(tmp_path))

    def test_text_settings_are_saved_with_model(self, inputs, folder):
        model = replace(
            inputs.model(),
            tokenizer=inputs.tokenizer(TermRule.BYTES),
            keep_letters=True,
        )
        save_model(replace(model, tokenizer=Tokenizer()), folder)
        assert load_model(folder).tokenizer.stopwords.isEmpty()
        save_model(model, folder)
        loaded = load_model(folder)
        assert (loaded.tokenizer.rule, loaded.keep_letters) == (TermRule.BYTES, True)
        assert_rows_equal(
            loaded.tokenizer.stopwords, model.tokenizer.stopwords.collect()
        )
        assert_rows_equal(loaded.vocabulary, model.vocabulary.collect())
        assert_rows_equal(loaded.topics, model.topics.collect())

    def test_load_rejects_incomplete_save(self, inputs, folder):
        inputs.model().topics.write.parquet(
            f"{folder.path}/v000000001-full--stopped/topics"
        )
        with pytest.raises(FileNotFoundError, match="no complete output"):
            load_model(folder)
        with folder.new_version() as path:
            inputs.model().topics.write.parquet(f"{path}/topics")
        with pytest.raises(FileNotFoundError, match="lacks"):
            load_model(folder)

    @pytest.mark.parametrize(
        ("part", "kept", "complaint"),
        [
            ("vocabulary", "term_id < 100", "vocabulary's size"),
            ("vocabulary", "term_id != 5", "one to one"),
            ("vocabulary", "false", "empty"),
            ("topics", "topic_id != 5", "topic ids"),
        ],
    )
    def test_scorer_rejects_inconsistent_model(self, inputs, part, kept, complaint):
        model = inputs.model()
        with pytest.raises(ValueError, match=complaint):
            Scorer(replace(model, **{part: getattr(model, part).filter(kept)}))

    def test_weights_must_be_finite(self, inputs):
        weights, alpha = inputs.model().parameters()
        with pytest.raises(ValueError, match="finite"):
            Scorer(inputs.model().with_parameters(Parameters(weights * np.inf, alpha)))

    @pytest.mark.parametrize(
        ("limit", "size"), [(MODEL_TERMS, 100), (MODEL_WEIGHTS, 1000)]
    )
    def test_scorer_rejects_oversized_model(self, inputs, configure, limit, size):
        configure(limit.key, size)
        with pytest.raises(ValueError, match=limit.key):
            Scorer(inputs.model())

    def test_reads_topics_saved_by_mllib(self, spark, features, output):
        lda = LDA(
            k=2, maxIter=1, docConcentration=[0.1, 0.2], optimizeDocConcentration=False
        )
        fitted = lda.fit(features)
        fitted._java_obj.oldLocalModel().save(spark.sparkContext._jsc.sc(), output)
        expected = zip(range(2), [0.1, 0.2], fitted.topicsMatrix().toArray().T.tolist())
        assert_rows_equal(read_mllib_topics(spark, output), expected)
