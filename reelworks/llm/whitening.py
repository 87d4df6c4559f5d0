"""PCA whitening of embeddings, independent of summation order.

Entries are quantised to integers, so the scatter matrix is an exact sum that Spark can aggregate in any
order, and its eigenvalues come from its exact characteristic polynomial. The same table therefore yields
bit-identical components on any cluster. Vectors are deduplicated before fitting, so that a heavily
duplicated vector cannot bias the components.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.functions.columns import as_column
from reelworks.llm.exact_spectrum import largest_eigenpairs
from reelworks.llm.frames import store, row_struct
from reelworks.llm.matrices import (
    as_lists,
    as_matrix,
    mean_and_covariance,
    compute_moments,
    sum_over_batches,
    add_intercept,
)
from reelworks.sources.scratch import scratch_scope

DEFAULT_SCALE = 256

# Integers are split into digits of this many bits, so that their products sum exactly in double precision.
_DIGIT_BITS = 16
_DIGITS = 64 // _DIGIT_BITS
_ROWS_PER_PRODUCT = 2 ** (52 - 2 * _DIGIT_BITS)
_OUTPUT_COLUMNS = ("whitened", "deviation")


@dataclass(frozen=True)
class WhiteningModel:
    """Whitening model fitted on ``count`` distinct quantised vectors, with exact ``sums`` as Python integers.

    ``components`` has one unit eigenvector of the covariance matrix per row, by descending ``eigenvalues``.
    ``explained`` is each component's explained variance ratio, and ``identity_error`` is the maximum
    absolute difference measured between the whitened vectors' covariance and the identity matrix.
    """

    scale: int
    count: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centre(self, vectors: np.ndarray) -> np.ndarray:
        """Mean-centre quantised vectors. Integer parts are subtracted exactly, so a large mean loses no precision."""
        count = max(self.count, 1)
        mean_int = (self.sums // count).astype(np.int64)
        mean_frac = (self.sums % count / count).astype(float)
        (high, low), (mean_high, mean_low) = np.divmod(vectors, 2**32), np.divmod(
            mean_int, 2**32
        )
        return (high - mean_high) * 2.0**32 + (low - mean_low) - mean_frac

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.centre(vectors) @ self.components.T / np.sqrt(self.eigenvalues)

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Return the exact sum of ``(count * x - sums) ** 2`` for each vector, or null on 64-bit overflow."""
        wrapped_diffs = vectors * self.count - (self.sums % 2**64).astype(
            np.uint64
        ).view(np.int64)
        exact = np.square(wrapped_diffs).sum(axis=1)
        approx = np.square(self.centre(vectors) * self.count).sum(axis=1)
        return pa.array(exact, mask=(exact < 0) | (approx > 1.5 * 2**63))


def fit_whitening(
    df: DataFrame,
    num_components: int,
    column: str = "embedding",
    scale: int = DEFAULT_SCALE,
) -> WhiteningModel:
    """Fit the top ``num_components`` components on distinct vectors, quantising each entry c as ``floor(scale * c)``.

    Vectors that are null or contain a null, NaN or infinite entry are excluded. Shorter vectors, including
    empty ones, are zero-padded, and entries saturate at 64 bits. Zero-variance directions cannot be
    whitened, so there may be fewer components: none for an empty table or a single distinct vector.
    Repeated eigenvalues get an orthonormal basis of their eigenspace. Memory use is quadratic in the
    maximum vector length and independent of the row count.
    """
    if num_components < 1:
        raise ValueError(f"components must be positive, not {num_components}")
    spark = df.sparkSession
    with scratch_scope(spark):
        distinct_df = store(
            df.where(_is_valid_vector(column))
            .select(_quantise(column, scale).alias("x"))
            .distinct()
        )
        dim = distinct_df.agg(F.max(F.size("x"))).first()[0] or 0
        moments = _exact_moments(distinct_df, dim)
        count, sums = moments[0, 0], moments[0, 1:]
        # Covariance scaled by count squared. With integer arithmetic, centring after aggregation is lossless.
        scatter = count * moments[1:, 1:] - np.outer(sums, sums)
        eigenpairs = largest_eigenpairs(spark, scatter, num_components)
        model = WhiteningModel(
            scale,
            count,
            sums,
            eigenvalues=np.array([float(value / count**2) for value, _ in eigenpairs]),
            components=np.array([vector for _, vector in eigenpairs]).reshape(
                len(eigenpairs), dim
            ),
            explained=np.array(
                [float(value / scatter.trace()) for value, _ in eigenpairs]
            ),
        )
        return replace(model, identity_error=_identity_error(distinct_df, model))


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Return rows with a valid vector, adding its ``whitened`` coordinates and ``deviation`` from the mean.

    Existing columns with those names are replaced; all others are preserved regardless of content.
    Duplicate rows are kept, entries beyond the fitted dimension are ignored, and no shuffle is needed.
    """

    @F.arrow_udf("whitened array<double>, deviation long")
    def transform(quantised: pa.Array) -> pa.Array:
        matrix = as_matrix(quantised, len(model.sums))
        return pa.StructArray.from_arrays(
            [as_lists(model.project(matrix)), model.deviations(matrix)], _OUTPUT_COLUMNS
        )

    result = transform(_quantise(column, model.scale)).alias("result")
    return (
        df.where(_is_valid_vector(column))
        .select(row_struct(df, _OUTPUT_COLUMNS), result)
        .select("row.*", "result.*")
    )


def _is_valid_vector(column: str) -> Column:
    """Check that all entries are finite. Null vectors or entries never match; Spark orders NaN above infinity."""
    return F.forall(
        as_column(column), lambda entry: F.abs(entry.cast("double")) < float("inf")
    )


def _quantise(column: str, scale: int) -> Column:
    return F.transform(
        as_column(column), lambda entry: F.floor(entry.cast("double") * scale)
    )


def _exact_moments(distinct_df: DataFrame, dim: int) -> np.ndarray:
    """Compute the count, sums and cross-product sums of the vectors in ``x``, as Python integers."""
    shape = (2 * _DIGITS - 1, dim + 1, dim + 1)

    def compute_digit_products(batch: pa.RecordBatch) -> np.ndarray:
        products = np.zeros(shape, np.int64)
        rows = add_intercept(as_matrix(batch["x"], dim))
        for start in range(0, len(rows), _ROWS_PER_PRODUCT):
            digits = _split_digits(rows[start : start + _ROWS_PER_PRODUCT])
            for left, right in np.ndindex(len(digits), len(digits)):
                products[left + right] += (digits[left].T @ digits[right]).astype(
                    np.int64
                )
        return products

    products = sum_over_batches(distinct_df, compute_digit_products, shape, exact=True)
    return sum(
        product * 2 ** (_DIGIT_BITS * position)
        for position, product in enumerate(products)
    )


def _split_digits(values: np.ndarray) -> list[np.ndarray]:
    """Split values into as few digits as needed, least significant first. The last digit carries the sign."""
    digits, base = [], 2**_DIGIT_BITS
    while values.min() < -base or values.max() > base:
        values, digit = np.divmod(values, base)
        digits.append(digit)
    return [digit.astype(float) for digit in (*digits, values)]


def _identity_error(distinct_df: DataFrame, model: WhiteningModel) -> float:
    num_components = len(model.eigenvalues)

    def compute_batch_moments(batch: pa.RecordBatch) -> np.ndarray:
        return compute_moments(model.project(as_matrix(batch["x"], len(model.sums))))

    _, covariance = mean_and_covariance(
        sum_over_batches(
            distinct_df, compute_batch_moments, (num_components + 1, num_components + 1)
        )
    )
    return float(np.abs(covariance - np.identity(num_components)).max(initial=0))
