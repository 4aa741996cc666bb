import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_column
from topicloom.llm.kernels.spectral import leading_eigenpairs, polar_factor
from topicloom.llm.queries import whitened_embeddings
from topicloom.llm.whitening import Whitening

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 1.0],
    [1.0, float("nan"), 1.0],
    [float("-inf"), 1.0, 1.0],
    [1.0, 2.0],
    [1e300] * 3,
]

SPECTRA = {
    "distinct": np.linspace(-3, 9, 40),
    "graded": 10.0 ** -np.arange(20),
    "repeated": np.repeat([5.0, 2.0, 0.0], 7),
    "clustered": 1 + 1e-13 * np.arange(30),
    "flat": np.ones(8),
    "zero": np.zeros(4),
    "single": np.array([3.0]),
    "huge": np.array([1e200, 3e199, 1e190]),
    "wide": np.random.default_rng(1).gamma(2, size=200),
}


def test_polar_factor_matches_svd():
    matrix = np.random.default_rng(0).standard_normal((30, 30))
    u, _, vt = np.linalg.svd(matrix)
    assert polar_factor(matrix) == pytest.approx(u @ vt, abs=1e-12)


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_to_double_precision(name):
    spectrum = SPECTRA[name]
    size = len(spectrum)
    scale = np.abs(spectrum).max() or 1
    basis = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size))).Q
    matrix = basis * spectrum @ basis.T
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, size)
    assert np.abs(eigenvalues - np.sort(spectrum)[::-1]).max() < 1e-13 * scale
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() < 1e-13 * scale
    )
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(size)).max() < 1e-13
    assert (
        np.abs(leading_eigenpairs(matrix, 3)[0] - eigenvalues[:3]).max() < 1e-13 * scale
    )


def test_handles_shift_equal_to_eigenvalue():
    matrix = np.kron(np.eye(2), [[2.0, 1, 0], [1, 2, 1], [0, 1, 2]])
    assert leading_eigenpairs(matrix, 6)[0] == pytest.approx(
        np.linalg.eigvalsh(matrix)[::-1], abs=1e-14
    )


def test_whitens_vectors_with_large_mean_regardless_of_merge_strategy(table, configure):
    configure("spark.topicloom.collectBytes", 1)
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) + 1e9
    vectors_df = table(enumerate(vectors.tolist()), VECTOR_SCHEMA, partitions=4)
    whitening = Whitening.fit(vectors_df)
    whitened = np.array(collect_column(whitening.apply(vectors_df), "whitened"))
    assert whitened.T @ whitened / 300 == pytest.approx(np.eye(6), abs=1e-10)
    assert whitening.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov((vectors - 1e9).T, ddof=0))[::-1], rel=1e-9
    )
    assert (
        whitening.identity_error(vectors_df)
        < 1e-10
        < whitening.identity_error(vectors_df.filter("vec_id < 50"))
    )


def test_returns_null_for_invalid_vectors_and_drops_zero_variance_components(table):
    collinear_vectors = [[x, 2.0 * x, 7.0] for x in (-1.0, 1.0, 1.0, -1.0)]
    vectors_df = table(
        [(None, vector) for vector in collinear_vectors + INVALID_VECTORS],
        VECTOR_SCHEMA,
    ).selectExpr("*", "'mine' AS whitened")
    whitened_df = Whitening.fit(vectors_df).apply(vectors_df)
    assert whitened_df.columns == vectors_df.columns
    expected = [pytest.approx([x]) for x, *_ in collinear_vectors] + [None] * len(
        INVALID_VECTORS
    )
    assert collect_column(whitened_df, "whitened") == expected


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_zero_variance_input_has_no_components(spark, table, tmp_path, vectors):
    vectors_df = table(enumerate(vectors), VECTOR_SCHEMA)
    assert collect_column(Whitening.fit(vectors_df).apply(vectors_df), "whitened") == [
        vector and [] for vector in vectors
    ]
    vectors_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_query_matches_numpy_eigendecomposition_of_distinct_vectors(
    spark, generated, tmp_path
):
    vectors = pq.read_table(f"{generated}/embeddings.parquet")["embedding"].to_pylist()
    vectors += vectors[:1] * 200
    embeddings = pa.array(vectors + INVALID_VECTORS, pa.list_(pa.float64()))
    pq.write_table(
        pa.table({"vec_id": range(len(embeddings)), "embedding": embeddings}),
        tmp_path / "embeddings.parquet",
    )
    result = (
        whitened_embeddings(spark, str(tmp_path))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(vectors), 16)
        for name in result.column_names
    }

    quantized = np.floor(np.array(vectors) * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(quantized, axis=0)
    count, sums = len(distinct), distinct.sum(axis=0)
    variances, eigenvectors = np.linalg.eigh(np.cov((distinct - 1_000_000).T, ddof=0))
    expected = (
        (count * quantized - sums)
        / count
        @ (eigenvectors / np.sqrt(variances))[:, :-17:-1]
    )
    assert (actual["component"] == np.arange(1, 17)).all() and (
        actual["n"] == count
    ).all()
    assert (
        actual["deviation"].T == np.square(count * quantized - sums).sum(axis=1)
    ).all()
    assert (
        np.abs(
            actual["whitened"] - expected * np.sign(actual["whitened"][0] * expected[0])
        ).max()
        < 1e-10
    )
    assert actual["explained"][0] == pytest.approx(
        variances[:-17:-1] / variances.sum(), rel=1e-12
    )
    assert 0 < actual["identity_error"].max() < 1e-12
