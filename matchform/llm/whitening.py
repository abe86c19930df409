"""PCA whitening: project embeddings onto their top principal components, each scaled to unit variance.

Tasks sum the vectors, then the outer products of the centred vectors. Only these aggregates, whose size depends only
on the dimension, are collected to the driver. The projection is broadcast and applied without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from matchform.llm.eigenpairs import compute_top_eigenpairs
from matchform.llm.staging import stage
from matchform.operators.arrow_tasks import Batches, register_pickle_by_value

register_pickle_by_value(__name__)

# Components below this explained variance ratio are rounding noise and cannot be scaled to unit variance.
MIN_VARIANCE_RATIO = 1e-13


@dataclass(frozen=True)
class VectorStats:
    """The count, per-dimension ``totals`` (exact for integers), mean and covariance of a set of vectors."""

    n_vectors: int
    totals: list[Decimal | float]
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """Training vector statistics (``spread``), the top ``variances`` and their ``components``, one per column."""

    spread: VectorStats
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.spread.covariance)


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null, non-empty and contains only finite numbers."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(is_finite & (F.size(vector) > 0), F.lit(False))


def fit_whitening(
    df: DataFrame, column: str = "embedding", n_components: int = 4
) -> WhiteningModel:
    """Fit a whitening model on an array column. Duplicate vectors all count, so deduplicate first if needed.

    Vectors are skipped if they are null or empty, contain a null or non-finite element, or differ from the most
    common length (the longer one on a tie). The model has fewer than ``n_components`` components if the data has
    lower rank, and none for empty input. Tied eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    """
    stats = compute_vector_stats(df, column)
    if not stats.n_vectors:
        return WhiteningModel(stats, np.zeros(0), np.zeros((0, 0)))
    variances, components = compute_top_eigenpairs(
        stats.covariance, min(n_components, len(stats.mean))
    )
    is_significant = variances > MIN_VARIANCE_RATIO * (
        np.trace(stats.covariance) or np.inf
    )
    return WhiteningModel(
        stats, variances[is_significant], components[:, is_significant]
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` array column with one element per component, or null for vectors that fitting would skip."""
    n_dimensions, n_components = model.components.shape
    params_bc = df.sparkSession.sparkContext.broadcast(
        (model.spread.mean, model.components / np.sqrt(model.variances))
    )

    def project(vectors: pa.Array) -> pa.Array:
        mean, projection = params_bc.value
        whitened = (_to_matrix(vectors.drop_null(), n_dimensions) - mean) @ projection
        list_offsets = n_components * np.append(
            0, np.cumsum(vectors.is_valid().to_numpy(zero_copy_only=False))
        )
        return pa.ListArray.from_arrays(
            pa.array(list_offsets, pa.int32()), whitened.ravel(), mask=vectors.is_null()
        )

    vector = F.col(column)
    valid_vector = F.when(
        is_finite_vector(vector) & (F.size(vector) == n_dimensions),
        vector.cast("array<double>"),
    )
    return df.withColumn(
        "whitened", F.arrow_udf(project, "array<double>")(valid_vector)
    )


def identity_error(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix."""
    covariance = compute_vector_stats(
        stage(whiten(df, model, column).select("whitened")), "whitened"
    ).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def compute_vector_stats(df: DataFrame, column: str) -> VectorStats:
    """Compute statistics of the valid vectors, with a two-pass population covariance (centre, then multiply)."""
    vectors_df = df.select(F.col(column).alias("vector")).filter(
        is_finite_vector(F.col("vector"))
    )
    most_common_size_df = (
        vectors_df.groupBy(F.size("vector").alias("size"))
        .count()
        .selectExpr("max(struct(count, size))")
    )
    n_vectors, n_dimensions = most_common_size_df.first()[0] or (0, 0)
    if not n_vectors:
        return VectorStats(0, [], np.zeros(0), np.zeros((0, 0)))
    vectors_df = vectors_df.filter(F.size("vector") == n_dimensions)
    totals = _sum_by_dimension(vectors_df)
    mean = np.array([float(total / n_vectors) for total in totals])
    return VectorStats(
        n_vectors, totals, mean, _compute_scatter_matrix(vectors_df, mean) / n_vectors
    )


def _sum_by_dimension(vectors_df: DataFrame) -> list[Decimal | float]:
    is_integral = isinstance(
        vectors_df.schema["vector"].dataType.elementType, IntegralType
    )
    sum_expr = F.sum(F.col("entry").cast("decimal(28, 0)" if is_integral else "double"))
    totals_df = (
        vectors_df.select(F.posexplode("vector").alias("dimension", "entry"))
        .groupBy("dimension")
        .agg(sum_expr)
    )
    return [total for _, total in sorted(totals_df.collect())]


def _compute_scatter_matrix(vectors_df: DataFrame, mean: np.ndarray) -> np.ndarray:
    n_dimensions = len(mean)

    def sum_outer_products(batches: Batches) -> Iterator[pa.RecordBatch]:
        products = np.zeros((n_dimensions, n_dimensions))
        for batch in batches:
            centred = _to_matrix(batch[0], n_dimensions) - mean
            products += centred.T @ centred
        flat_indices = np.flatnonzero(np.triu(products))
        yield pa.record_batch(
            {"cell": flat_indices, "product": products.ravel()[flat_indices]}
        )

    partial_sums_df = vectors_df.select(
        F.col("vector").cast("array<double>")
    ).mapInArrow(sum_outer_products, "cell long, product double")
    sums = (
        partial_sums_df.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    upper = np.zeros((n_dimensions, n_dimensions))
    upper.flat[sums["cell"].to_numpy()] = sums["product"].to_numpy()
    return upper + np.triu(upper, 1).T


def _to_matrix(vectors: pa.Array, n_dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), n_dimensions)
