"""Sparse ridge regression using conjugate gradients with a two-level preconditioner.

Coefficients are aggregated into a fixed number of groups, and this coarse problem is solved
directly. The coarse solver provides the initial guess and preconditions each iteration, in which
Spark multiplies the rows by the current search directions. Fewer coefficients per group means
fewer iterations.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline, least

from tallyhouse.errors import JobError
from tallyhouse.operators.joins import join_salted
from tallyhouse.session import run_concurrently

# Number of leading coefficients that get their own group. The rest are assigned round-robin to
# the same number of additional groups.
_SINGLES = 128
MOST_PASSES = 500
_TOLERANCE = 1e-12


def solve_ridge(df: DataFrame, num_terms: int, penalties: np.ndarray) -> np.ndarray:
    """Return the coefficients that minimise the weighted squared error plus L2 penalties.

    Each row has a `weight`, a `target` and `num_terms` `terms`, each holding a coefficient index
    (`unknown`) and a feature value (`factor`). `penalties` and the result have one row per
    coefficient and one column per problem. Raises `JobError` if the solver does not converge.
    """
    size = len(penalties)
    (rhs, diagonal), coarse_matrix = run_concurrently(
        df.sparkSession,
        lambda: _compute_rhs_and_diagonal(df, size),
        lambda: _build_coarse_matrix(df),
    )
    inv_diagonal = 1 / np.where(diagonal + penalties > 0, diagonal + penalties, 1)
    solve_coarse = _build_coarse_solver(coarse_matrix, penalties)

    def matvec(vectors: np.ndarray) -> np.ndarray:
        return _multiply_normal_matrix(df, num_terms, vectors) + penalties * vectors

    solution = solve_coarse(np.broadcast_to(rhs, penalties.shape))
    residual = rhs - matvec(solution)
    direction = 0
    prev_rho = 1
    threshold = _TOLERANCE**2 * _column_dot_products(rhs, inv_diagonal * rhs)
    for _ in range(MOST_PASSES):
        is_unconverged = (
            _column_dot_products(residual, inv_diagonal * residual) > threshold
        )
        if not is_unconverged.any():
            return solution
        preconditioned = inv_diagonal * residual + solve_coarse(residual)
        rho = np.where(
            is_unconverged, _column_dot_products(residual, preconditioned), 1
        )
        direction = is_unconverged * (preconditioned + rho / prev_rho * direction)
        prev_rho = rho
        product = matvec(direction)
        step = rho / np.where(
            is_unconverged, _column_dot_products(direction, product), 1
        )
        solution = solution + step * direction
        residual = residual - step * product
    raise JobError(f"the model did not converge in {MOST_PASSES} passes")


def _column_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=0)


def _compute_rhs_and_diagonal(df: DataFrame, size: int) -> list[np.ndarray]:
    """Return the right-hand side and the diagonal of the normal equations as column vectors."""
    return np.hsplit(_sum_by_coefficient(df, size, [col("target"), col("factor")]), 2)


def _multiply_normal_matrix(
    df: DataFrame, num_terms: int, vectors: np.ndarray
) -> np.ndarray:
    """Multiply the normal matrix by `vectors` without materializing the matrix."""
    size, num_vectors = vectors.shape
    values = pa.ListArray.from_arrays(
        np.arange(size + 1) * num_vectors, vectors.ravel()
    )
    vectors_df = df.sparkSession.createDataFrame(
        pa.table({"key": np.arange(size), "values": values})
    )
    terms = [col("terms")[position] for position in range(num_terms)]
    df = keyed_df = df.withColumns(
        {f"key_{n}": term.unknown for n, term in enumerate(terms)}
    )
    for position in range(num_terms):
        lookup = vectors_df.toDF(f"key_{position}", f"values_{position}")
        df = join_salted(df, lookup, f"key_{position}", like=keyed_df)
    predictions = [
        sum(
            term.factor * col(f"values_{position}")[n]
            for position, term in enumerate(terms)
        )
        for n in range(num_vectors)
    ]
    return _sum_by_coefficient(df, size, predictions)


def _sum_by_coefficient(df: DataFrame, size: int, values: list[Column]) -> np.ndarray:
    sums = (F.sum(col("weight") * col("factor") * value) for value in values)
    totals = df.select("*", inline("terms")).groupBy("unknown").agg(*sums).toArrow()
    dense = np.zeros((size, len(values)))
    dense[totals["unknown"].to_numpy()] = np.column_stack(totals.columns[1:])
    return dense


def _build_coarse_matrix(df: DataFrame) -> np.ndarray:
    """Return the normal matrix with coefficients constrained to be equal within each group."""
    left, right = col("one"), col("other")
    entries = (
        df.withColumn("one", explode("terms"))
        .withColumn("other", explode("terms"))
        .groupBy(
            *(least(t.unknown, _SINGLES + t.unknown % _SINGLES) for t in (left, right))
        )
        .agg(F.sum(col("weight") * left.factor * right.factor))
        .toArrow()
    )
    matrix = np.zeros((2 * _SINGLES, 2 * _SINGLES))
    matrix[entries[0].to_numpy(), entries[1].to_numpy()] = entries[2].to_numpy()
    return matrix


def _build_coarse_solver(
    coarse_matrix: np.ndarray, penalties: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    coef_indices = np.arange(len(penalties))
    groups = np.minimum(coef_indices, _SINGLES + coef_indices % _SINGLES)
    submatrix = coarse_matrix[: len(groups), : len(groups)]
    matrices = [
        submatrix + np.diag(np.bincount(groups, column)) for column in penalties.T
    ]

    def solve(rhs: np.ndarray) -> np.ndarray:
        systems = zip(
            matrices,
            (np.bincount(groups, rhs_column) for rhs_column in rhs.T),
            strict=True,
        )
        return np.column_stack(
            [np.linalg.lstsq(*system)[0][groups] for system in systems]
        )

    return solve
