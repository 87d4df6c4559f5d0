"""Convert between array columns and matrices within a task, and sum small matrices across a DataFrame."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Return a matrix with one row per list, zero-padded or truncated to ``width``."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def add_intercept(matrix: np.ndarray) -> np.ndarray:
    """Prepend a column of ones, so the Gram matrix also holds the row count and column sums."""
    return np.pad(matrix, ((0, 0), (1, 0)), constant_values=1)


def compute_moments(matrix: np.ndarray) -> np.ndarray:
    """Return the row count, column sums and cross-product sums as one matrix that is additive across batches."""
    augmented = add_intercept(matrix)
    return augmented.T @ augmented


def mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and population covariance from the output of :func:`compute_moments`."""
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    exact: bool = False,
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch of ``df`` and sum the resulting arrays of ``shape`` element-wise in Spark.

    With ``exact``, the arrays must hold 64-bit integers, and the sums are Python integers that cannot overflow.
    """

    def emit_nonzero_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch_fn(batch).ravel()
            nonzero = np.flatnonzero(values)
            yield pa.record_batch({"cell": nonzero, "value": values[nonzero]})

    partial_sums = df.mapInArrow(
        emit_nonzero_cells, f"cell long, value {'long' if exact else 'double'}"
    )
    sums = (
        partial_sums.groupBy("cell")
        .agg(F.sum(F.col("value").cast("decimal(38,0)" if exact else "double")))
        .toArrow()
    )
    total = np.zeros(shape, object if exact else float)
    total.flat[sums[0].to_numpy()] = (
        np.array([int(v) for v in sums[1].to_pylist()], object) if exact else sums[1]
    )
    return total
