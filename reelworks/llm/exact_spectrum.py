"""Top eigenpairs of a positive semi-definite integer matrix, computed from its exact characteristic polynomial.

The polynomial is computed modulo many primes by Hessenberg reduction, then reconstructed with the Chinese
remainder theorem (Cohen, "A Course in Computational Algebraic Number Theory", 1993). Its roots are isolated
in exact arithmetic, so zero and repeated eigenvalues are detected reliably. Inverse iteration at each root
then yields its eigenspace. The per-prime and per-root work is distributed across Spark executors.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Doubles represent all integers up to this exactly, so primes are chosen to keep matrix products of residues below it.
_MAX_EXACT_DOUBLE_INT = 2**53
# Roots are bisected to this relative width; any that still share an interval are treated as one repeated root.
_ROOT_TOLERANCE = Fraction(1, 2**128)
_GUARD_DIGITS = 80
_INVERSE_ITERATIONS = 3
# Double-precision refinement needs a root at least this fraction of the trace away from zero and all other roots.
_MIN_EIGENGAP = 2.0**-30
_MAX_REFINEMENTS = 12
# Fractional bits of a refined vector: working precision, precision required to converge, and output precision.
_WORKING_BITS = 160
_SETTLED_BITS = 120
_KEPT_BITS = 88


class Root(NamedTuple):
    """An isolated root: a tight upper bound ``value``, the number of ``larger`` roots, and its ``multiplicity``."""

    value: Fraction
    larger: int
    multiplicity: int


def largest_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, count: int
) -> list[tuple[Fraction, np.ndarray]]:
    """Return up to ``count`` positive eigenvalues in descending order, with orthonormal eigenvectors.

    ``matrix`` must contain Python integers. Each vector is signed so that its largest-magnitude entry is positive.
    """
    polynomial = characteristic_polynomial(spark, matrix)
    rank = max(index for index, coefficient in enumerate(polynomial) if coefficient)
    count = min(count, rank)

    def compute_eigenpairs(index: int) -> list[tuple[Fraction, np.ndarray]]:
        root = isolate_root(polynomial[: rank + 1], index)
        if root.larger < index:
            return []
        vectors = null_space(matrix, root.value, min(root.multiplicity, count - index))
        return [(root.value, vector) for vector in vectors]

    return [
        pair
        for pairs in _map_on_executors(spark, compute_eigenpairs, count)
        for pair in pairs
    ]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Return the coefficients of ``det(x I - matrix)``, highest degree first."""
    size = len(matrix)
    # The absolute coefficients sum to the product of all (1 + eigenvalue), which is largest for equal eigenvalues.
    primes = _primes_with_product_above(
        2 * (2 + matrix.trace() // max(size, 1)) ** size, size
    )
    residues = _map_on_executors(
        spark, lambda index: polynomial_modulo(matrix, primes[index]), len(primes)
    )
    coefficients, modulus = np.zeros(size + 1, object), 1
    for prime, residue in zip(primes, residues, strict=True):
        coefficients += (
            (residue.astype(object) - coefficients % prime)
            * pow(modulus, -1, prime)
            % prime
            * modulus
        )
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in coefficients]


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Compute the characteristic polynomial modulo ``prime`` by expanding the Hessenberg form's leading minors."""
    hessenberg = _hessenberg((matrix % prime).astype(float), prime)
    size = len(matrix)
    minors = np.identity(size + 1)
    subdiag_products = np.ones(size, np.int64)
    for col in range(size):
        end = col + 1
        subdiag_products[:col] = (
            subdiag_products[:col] * hessenberg[col, col - 1] % prime
        )
        minors[end, 1:end] = minors[col, :col]
        expansion = _matmul_mod(
            hessenberg[:end, col] * subdiag_products[:end] % prime,
            minors[:end, :end],
            prime,
        )
        minors[end, :end] = (minors[end, :end] - expansion) % prime
    return minors[-1, ::-1].astype(np.int64)


def isolate_root(polynomial: Sequence[int], index: int) -> Root:
    """Isolate the ``index``-th largest root (zero-based) of a monic polynomial with only positive roots.

    Bisection counts the roots above the midpoint until the interval holds one root, then switches to a sign test.
    """
    low = Fraction(0)
    high = Fraction(2 ** abs(polynomial[1]).bit_length())
    roots_above_low = len(polynomial) - 1
    roots_above_high = 0
    while high - low > low * _ROOT_TOLERANCE:
        mid = (low + high) / 2
        terms = _taylor_terms(polynomial, mid)
        if roots_above_low - roots_above_high == 1:
            roots_above_mid = roots_above_high + (
                next(terms) * (-1) ** roots_above_high < 0
            )
        else:
            # Descartes' rule of signs is exact when all roots are real.
            roots_above_mid = sum(
                a != b for a, b in pairwise(term > 0 for term in terms if term)
            )
        if roots_above_mid > index:
            low, roots_above_low = mid, roots_above_mid
        else:
            high, roots_above_high = mid, roots_above_mid
    return Root(high, roots_above_high, roots_above_low - roots_above_high)


def null_space(matrix: np.ndarray, eigenvalue: Fraction, count: int) -> np.ndarray:
    """Return ``count`` orthonormal rows in the numerical null space of ``matrix - eigenvalue * I``.

    Uses inverse iteration. A well-separated eigenvalue needs only a few exact matrix-vector products.
    Repeated, clustered or near-zero eigenvalues fall back to a high-precision decimal factorisation.
    """
    refined = _refined_null_vector(matrix, eigenvalue) if count == 1 else None
    return (
        _decimal_null_space(matrix, eigenvalue, count)
        if refined is None
        else refined[None]
    )


def _refined_null_vector(matrix: np.ndarray, eigenvalue: Fraction) -> np.ndarray | None:
    """Run residual inverse iteration (Neumaier, 1985), returning None if doubles cannot resolve the eigenvalue.

    Residuals are exact and only the corrections use doubles, so their rounding error does not affect the result.
    """
    trace = matrix.trace()
    identity = np.identity(len(matrix))
    shifted = (matrix / trace).astype(float) - float(eigenvalue / trace) * identity
    estimate = np.random.default_rng(0).normal(size=len(matrix))
    try:
        for _ in range(_INVERSE_ITERATIONS):
            estimate = np.linalg.solve(
                shifted - np.finfo(float).resolution * identity, estimate
            )
            estimate /= np.linalg.norm(estimate)
        inverse = np.linalg.inv(shifted + np.outer(estimate, estimate))
    except np.linalg.LinAlgError:
        return None
    if min(eigenvalue / trace, 1 / np.linalg.norm(inverse)) < _MIN_EIGENGAP:
        return None

    to_int, (numerator, denominator) = (
        np.frompyfunc(int, 1, 1),
        eigenvalue.as_integer_ratio(),
    )
    vector = to_int(estimate * 2.0**_WORKING_BITS)
    for _ in range(_MAX_REFINEMENTS):
        residual = (matrix @ vector * denominator - vector * numerator) / (
            denominator * trace
        )
        correction = inverse @ residual.astype(float)
        vector -= to_int(correction)
        if np.abs(correction).max() < 2.0 ** (_WORKING_BITS - _SETTLED_BITS):
            norm = math.isqrt(vector @ vector)
            rounded = np.array(
                [round(Fraction(entry << _KEPT_BITS, norm)) for entry in vector], object
            )
            return (
                (rounded if max(rounded, key=abs) > 0 else -rounded) / 2**_KEPT_BITS
            ).astype(float)
    return None


def _decimal_null_space(
    matrix: np.ndarray, eigenvalue: Fraction, count: int
) -> np.ndarray:
    with localcontext() as context:
        context.prec = (
            _GUARD_DIGITS + int(matrix.trace() / eigenvalue).bit_length() // 3
        )
        shift = Decimal(eigenvalue.numerator) / eigenvalue.denominator
        shifted = matrix - shift * np.identity(len(matrix), object)
        solve = _make_solver(shifted, least_pivot=shift.scaleb(-_GUARD_DIGITS // 2))
        vectors = (
            np.random.default_rng(0)
            .integers(-(2**40), 2**40, (count, len(matrix)))
            .astype(object)
        )
        for _ in range(_INVERSE_ITERATIONS):
            for index in range(count):
                vector = solve(vectors[index])
                for basis_vector in vectors[:index]:
                    vector -= (vector @ basis_vector) * basis_vector
                vectors[index] = vector / (vector @ vector).sqrt().copy_sign(
                    max(vector, key=abs)
                )
    return vectors.astype(float)


def _hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Reduce ``matrix`` to upper Hessenberg form modulo ``prime`` by a similarity transform.

    Each column expresses the image of one basis vector in the current basis, and the residual becomes the next
    basis vector. ``inverse`` inverts the basis at its pivots, so each step costs four matrix-vector products.
    """
    size = len(matrix)
    hessenberg = np.zeros((size, size), np.int64)
    basis = np.zeros((size, size))
    inverse = np.identity(size)
    pivots = np.zeros(size, np.int64)
    is_free = np.ones(size, bool)
    residual = np.zeros(size, np.int64)
    for step in range(size):
        end = step + 1
        pivot = (residual if residual.any() else is_free).argmax()
        if residual[pivot]:
            hessenberg[step, step - 1] = residual[pivot]
            basis[step] = residual * pow(int(residual[pivot]), -1, prime) % prime
        pivots[step], is_free[pivot], basis[step, pivot] = pivot, False, 1
        inverse[step, :step] = _matmul_mod(
            -basis[:step, pivot], inverse[:step, :step], prime
        )
        image = _matmul_mod(basis[step], matrix.T, prime)
        hessenberg[:end, step] = _matmul_mod(
            image[pivots[:end]], inverse[:end, :end].T, prime
        )
        residual = (
            image - _matmul_mod(hessenberg[:end, step], basis[:end], prime)
        ) % prime
    return hessenberg


def _matmul_mod(vector: np.ndarray, matrix: np.ndarray, prime: int) -> np.ndarray:
    return (vector.astype(float) @ matrix).astype(np.int64) % prime


def _taylor_terms(polynomial: Sequence[int], point: Fraction) -> Iterator[int]:
    """Yield the Taylor coefficients at a dyadic rational ``point``, scaled to integers with the same signs."""
    numerator = point.numerator
    fraction_bits = point.denominator.bit_length() - 1
    terms = [
        coefficient << fraction_bits * power
        for power, coefficient in enumerate(polynomial)
    ]
    while terms:
        for index in range(1, len(terms)):
            terms[index] += terms[index - 1] * numerator
        yield terms.pop()


def _make_solver(
    matrix: np.ndarray, least_pivot: Decimal
) -> Callable[[np.ndarray], np.ndarray]:
    """LU-factorise a decimal matrix in place and return a solver. Near-zero pivots are set to ``least_pivot``."""
    size, perm = len(matrix), np.arange(len(matrix))
    for step in range(size):
        pivot = step + np.abs(matrix[step:, step]).argmax()
        matrix[[step, pivot]], perm[[step, pivot]] = (
            matrix[[pivot, step]],
            perm[[pivot, step]],
        )
        if abs(matrix[step, step]) < least_pivot:
            matrix[step, step] = least_pivot
        matrix[step + 1 :, step] /= matrix[step, step]
        matrix[step + 1 :, step + 1 :] -= np.outer(
            matrix[step + 1 :, step], matrix[step, step + 1 :]
        )

    def solve(rhs: np.ndarray) -> np.ndarray:
        solution = rhs[perm]
        for step in range(1, size):
            solution[step] -= matrix[step, :step] @ solution[:step]
        for step in reversed(range(size)):
            solution[step] /= matrix[step, step]
            solution[:step] -= matrix[:step, step] * solution[step]
        return solution

    return solve


def _primes_with_product_above(bound: int, size: int) -> list[int]:
    """Return primes whose product exceeds ``bound``.

    Picks the largest primes for which a dot product of ``size`` residues is exact in double precision.
    """
    limit = math.isqrt(_MAX_EXACT_DOUBLE_INT // max(size, 1))
    divisors = np.arange(2, math.isqrt(limit) + 1)
    primes = []
    product = 1
    for candidate in range(limit, divisors[-1], -1):
        if (candidate % divisors).all():
            primes.append(candidate)
            product *= candidate
            if product > bound:
                return primes
    raise ValueError(f"{size} dimensions are too many for an exact polynomial")


def _map_on_executors(
    spark: SparkSession, func: Callable[[int], object], count: int
) -> list:
    """Map ``func`` over ``range(count)`` on the executors. Results are collected in order and must be small."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [pickle.dumps(func(index)) for index in batch["id"].to_pylist()]
            yield batch.append_column("result", pa.array(results, pa.binary()))

    num_tasks = max(min(count, spark.sparkContext.defaultParallelism), 1)
    rows = (
        spark.range(count, numPartitions=num_tasks)
        .mapInArrow(map_batches, "id long, result binary")
        .collect()
    )
    return [pickle.loads(row.result) for row in sorted(rows)]
