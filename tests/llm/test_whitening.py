"""Compare eigenpairs and whitened vectors against a dense solver. All vectors are random."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchform.llm.eigenpairs import (
    compute_top_eigenpairs,
    compute_sturm_counts,
    tridiagonalise,
)
from matchform.llm.queries import whitened_embeddings
from matchform.llm.whitening import fit_whitening, identity_error, whiten
from matchform.sources.scratch import create_small_df
from tests.helpers import get_physical_plan
from tests.llm.corpora import CONFLICTING_COLUMNS

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 0.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
    [1.0, 2.0],
]


def make_matrix_with_eigenvalues(eigenvalues, seed=0):
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues), len(eigenvalues)))
    )
    return basis * eigenvalues @ basis.T


def create_vectors_df(spark, vectors):
    return create_small_df(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )


MATRICES = {
    "distinct": make_matrix_with_eigenvalues(np.linspace(1, 9, 64)),
    "tied": make_matrix_with_eigenvalues([5, 5, 5, 5, 5, 1, 1, 0]),
    "nearly tied": make_matrix_with_eigenvalues(
        [1 + 1e-15, 1, 1 - 1e-12, 1 - 1e-8, 1 - 1e-4, 0.5]
    ),
    "graded": make_matrix_with_eigenvalues(10.0 ** -np.arange(0, 24, 3)),
    "diagonal": np.diag([1.0, 3, 3, 0, 2]),
    "identity": 1e200 * np.eye(6),
    "zero": np.zeros((4, 4)),
    "single": np.array([[2.0]]),
    "close pairs": np.diag(np.abs(np.arange(-10.0, 11)))
    + np.eye(21, k=1)
    + np.eye(21, k=-1),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_exact_and_orthonormal(name):
    matrix = MATRICES[name]
    n_pairs = min(6, len(MATRICES[name]))
    eigenvalues, eigenvectors = compute_top_eigenpairs(matrix, n_pairs)
    tolerance = 1e-13 * max(np.abs(matrix).max(), 1)
    np.testing.assert_allclose(
        eigenvalues, np.linalg.eigvalsh(matrix)[::-1][:n_pairs], rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(n_pairs), atol=1e-12
    )


def test_sturm_counts_eigenvalues_below_shift():
    diagonal, off_diagonal, _ = tridiagonalise(
        make_matrix_with_eigenvalues([1, 2, 2, 4])
    )
    assert compute_sturm_counts(
        diagonal, off_diagonal, np.array([0, 1.5, 3, 5])
    ).tolist() == [0, 1, 3, 4]


def test_whitening_handles_large_offset_and_invalid_vectors(spark):
    valid_vectors = np.random.default_rng(1).normal(size=(300, 3)) * [1, 5, 0.1] + 1e8
    df = create_vectors_df(
        spark, [*valid_vectors.tolist(), *INVALID_VECTORS]
    ).repartition(4)
    df = df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in (*CONFLICTING_COLUMNS, "vector", "whitened")
        ),
    )
    model = fit_whitening(df, n_components=5)

    actual = whiten(df, model).toArrow().sort_by("vec_id").to_pylist()

    variances, components = np.linalg.eigh(np.cov(valid_vectors.T, bias=True))
    expected = (
        (valid_vectors - valid_vectors.mean(axis=0)) @ components / np.sqrt(variances)
    )[:, ::-1]
    np.testing.assert_allclose(
        np.abs([row["whitened"] for row in actual[:300]]), np.abs(expected), atol=1e-5
    )
    assert [row["whitened"] for row in actual[300:]] == [None] * len(INVALID_VECTORS)
    assert all(
        row[name] == name for row in actual for name in (*CONFLICTING_COLUMNS, "vector")
    )
    assert identity_error(df, model) < 1e-9
    assert get_physical_plan(whiten(df, model)).count("Exchange") == get_physical_plan(
        df
    ).count("Exchange")


@pytest.mark.parametrize(
    "vectors, n_components",
    [
        ([], 0),
        (INVALID_VECTORS[:5], 0),
        ([[1.0, 2.0]] * 3, 0),
        ([[0.0, 0.0, 1.0], [2.0, 2.0, 1.0], [2.0, 2.0, 1.0]], 1),
    ],
)
def test_zero_variance_components_are_dropped(spark, tmp_path, vectors, n_components):
    create_vectors_df(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(actual) == n_components * len(vectors)
    assert all(
        (row.n, abs(row.whitened), row.explained) == pytest.approx((2, 1, 1))
        for row in actual
    )


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    create_vectors_df(spark, [[1e30], [1e15], [0.0]]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert [
        row.deviation for row in whitened_embeddings(spark, str(tmp_path)).collect()
    ] == [None] * 3


def test_whitened_embeddings_match_dense_solver(spark, small_dir):
    table = pq.read_table(f"{small_dir}/embeddings.parquet").sort_by("vec_id")
    quantised = np.floor(256 * np.array(table["embedding"].to_pylist())).astype(
        np.int64
    )
    distinct = np.unique(quantised, axis=0)
    variances, components = (
        array[..., :-5:-1] for array in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    expected = (quantised - distinct.mean(axis=0)) @ components / np.sqrt(variances)

    actual = (
        whitened_embeddings(spark, small_dir)
        .toPandas()
        .pivot(index="vec_id", columns="component")
    )

    signs = np.sign(actual.whitened.to_numpy()[0] * expected[0])
    np.testing.assert_allclose(actual.whitened, expected * signs, atol=1e-10)
    np.testing.assert_allclose(
        actual.explained.iloc[0], variances / distinct.var(axis=0).sum(), rtol=1e-12
    )
    assert (
        actual.deviation[4].tolist()
        == ((len(distinct) * quantised - distinct.sum(axis=0)) ** 2)
        .sum(axis=1)
        .tolist()
    )
    assert (
        set(actual.n[1]) == {len(distinct)}
        and actual.identity_error.max(axis=None) < 1e-12
    )
