"""Test whitening against exact rational arithmetic and NumPy's eigensolver."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from reelworks.llm import exact_spectrum, queries, whitening
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    create_df,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import disable_coalescing_and_broadcast, collect_rows

SCHEMA = "vec_id long, embedding array<double>"


def reference_characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Compute the characteristic polynomial's coefficients with the Faddeev-LeVerrier algorithm."""
    coefficients, product = [1], np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        product = matrix @ (
            product + coefficients[-1] * np.identity(len(matrix), object)
        )
        coefficients.append(-product.trace() // step)
    return coefficients


def generate_gram_matrix(
    num_rows: int, width: int, max_abs: int, seed: int
) -> np.ndarray:
    rng = random.Random(seed)
    entries = [
        [rng.choice([0, rng.randint(-max_abs, max_abs)]) for _ in range(width)]
        for _ in range(num_rows)
    ]
    return np.array(entries, object).T @ np.array(entries, object)


def assert_matches_numpy(actual: list[tuple], rows: list[tuple]) -> None:
    valid_rows = [
        (vec_id, v)
        for vec_id, v in rows
        if v is not None and all(c is not None and math.isfinite(c) for c in v)
    ]
    width = max(len(vector) for _, vector in valid_rows)
    quantised = {
        vec_id: tuple(math.floor(256 * c) for c in v) + (0,) * (width - len(v))
        for vec_id, v in valid_rows
    }
    samples = np.array(list(set(quantised.values())))
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(samples.T, bias=True))
    assert sorted(row[:2] for row in actual) == sorted(
        (vec_id, component) for vec_id, _ in valid_rows for component in (1, 2, 3, 4)
    )
    for (
        vec_id,
        component,
        count,
        deviation,
        whitened,
        explained,
        identity_error,
    ) in actual:
        vector, x = eigenvectors[:, -component], np.array(quantised[vec_id])
        vector = vector * np.sign(vector[np.abs(vector).argmax()])
        assert (count, deviation) == (
            len(samples),
            np.square(len(samples) * x - samples.sum(axis=0)).sum(),
        )
        assert whitened == pytest.approx(
            (x - samples.mean(axis=0)) @ vector / math.sqrt(eigenvalues[-component]),
            abs=1e-9,
        )
        assert explained == pytest.approx(
            eigenvalues[-component] / eigenvalues.sum(), rel=1e-12
        )
        assert identity_error < 1e-12


@pytest.mark.parametrize(
    "rows, width, largest", [(9, 7, 2), (3, 8, 100), (12, 9, 10**25), (1, 1, 5)]
)
def test_characteristic_polynomial_is_exact(spark, rows, width, largest):
    matrix = generate_gram_matrix(rows, width, largest, seed=rows)
    assert exact_spectrum.characteristic_polynomial(
        spark, matrix
    ) == reference_characteristic_polynomial(matrix)


@pytest.mark.parametrize("prime", [2, 3, 7])
def test_modular_reduction_finds_pivots_in_sparse_matrices(prime):
    for seed in range(30):
        matrix = generate_gram_matrix(4, 6, 3, seed)
        expected = [
            coefficient % prime
            for coefficient in reference_characteristic_polynomial(matrix)
        ]
        assert exact_spectrum.polynomial_modulo(matrix, prime).tolist() == expected


def test_isolates_roots_beyond_double_precision():
    roots = [10**30 + 1, 10**30, 8, 8, 8, 1]
    polynomial = reference_characteristic_polynomial(np.diag(np.array(roots, object)))
    for index, expected in enumerate(roots):
        root = exact_spectrum.isolate_root(polynomial, index)
        assert 0 <= root.value - expected <= Fraction(expected, 10**38)
        assert (root.larger, root.multiplicity) == (
            roots.index(expected),
            roots.count(expected),
        )


def test_products_of_largest_residues_are_exact():
    [prime] = exact_spectrum._primes_with_product_above(1, 40)
    matrix = prime - 1 - generate_gram_matrix(3, 40, 2, seed=0) % 5
    expected = [
        coefficient % prime
        for coefficient in reference_characteristic_polynomial(matrix)
    ]
    assert exact_spectrum.polynomial_modulo(matrix, prime).tolist() == expected


@pytest.mark.parametrize("largest", [9, 10**25])
def test_refined_null_vector_matches_high_precision_decimal_result(largest):
    matrix = generate_gram_matrix(40, 12, largest, seed=3)
    polynomial = reference_characteristic_polynomial(matrix)
    for index in range(12):
        root = exact_spectrum.isolate_root(polynomial, index).value
        [expected] = exact_spectrum._decimal_null_space(matrix, root, 1)
        assert (
            exact_spectrum._refined_null_vector(matrix, root).tolist()
            == expected.tolist()
        )


def test_eigenvalues_equal_in_double_precision_have_distinct_eigenvectors(spark):
    rotation = np.array([[3, -4], [4, 3]], object)
    matrix = rotation @ np.diag(np.array([10**24 + 1, 10**24], object)) @ rotation.T
    eigenpairs = exact_spectrum.largest_eigenpairs(spark, matrix, 2)
    assert [vector.tolist() for _, vector in eigenpairs] == [[0.6, 0.8], [0.8, -0.6]]


def test_query_matches_numpy(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assert_matches_numpy(
        collect_rows(queries.whitened_embeddings(spark, sample_dir)), rows
    )


def test_handles_malformed_and_duplicate_vectors(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(40, 6)).tolist()))
    malformed = [
        None,
        [1.0, None],
        [math.nan] * 6,
        [0.0, math.inf],
        [-math.inf],
        [],
        [0.5, -0.0],
    ]
    rows += [
        *enumerate(malformed, 100),
        *[(200 + n, rows[0][1]) for n in range(30)],
        rows[1],
    ]
    create_df(spark, rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_matches_numpy(
        collect_rows(queries.whitened_embeddings(spark, str(tmp_path))), rows
    )


def test_components_are_identical_after_repartitioning(spark):
    vectors = create_df(
        spark,
        list(enumerate(np.random.default_rng(2).normal(size=(200, 5)).tolist())),
        SCHEMA,
    )
    first = whitening.fit_whitening(vectors, 5)
    with disable_coalescing_and_broadcast(spark):
        second = whitening.fit_whitening(vectors.repartition(5), 5)
    assert (first.components == second.components).all() and (
        first.eigenvalues == second.eigenvalues
    ).all()


def test_repeated_eigenvalues_yield_orthonormal_basis_without_zero_variance_directions(
    spark,
):
    corners = [[*map(float, corner), 7.0] for corner in np.ndindex(2, 2, 2)]
    model = whitening.fit_whitening(
        create_df(spark, list(enumerate(corners)), SCHEMA), 4
    )
    assert model.eigenvalues.tolist() == [128.0**2] * 3 and model.identity_error < 1e-14
    assert model.components @ model.components.T == pytest.approx(
        np.identity(3), abs=1e-15
    )


def test_small_components_are_preserved_with_extreme_values(spark):
    rows = list(
        enumerate(
            [[sign * 1e300, 2.0**44 + offset] for sign in (-1, 1) for offset in (0, 1)]
        )
    )
    vectors = create_df(spark, rows, SCHEMA)
    model = whitening.fit_whitening(vectors, 2)
    assert (
        model.eigenvalues.tolist() == [2.0**126, 128.0**2]
        and model.identity_error < 1e-14
    )
    assert {row.deviation for row in whitening.whiten(vectors, model).collect()} == {
        None
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [])], [(1, [0.5, 2.0]), (None, [0.501, 2.0])]]
)
def test_zero_variance_yields_no_components(spark, tmp_path, rows):
    create_df(spark, rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_whiten_preserves_other_columns(spark):
    vectors = with_clashing_columns(
        create_df(spark, [(None, [0.0]), (None, [1.0])], SCHEMA)
    )
    vectors = vectors.selectExpr("*", "1 AS result", "2 AS x", "3 AS whitened")
    result = whitening.whiten(vectors, whitening.fit_whitening(vectors, 1))
    assert result.columns == [
        "vec_id",
        "embedding",
        *CLASHING_COLUMNS,
        "result",
        "x",
        "whitened",
        "deviation",
    ]
    assert sorted(row[-4:] for row in collect_rows(result)) == [
        (1, 2, [-1.0], 256**2),
        (1, 2, [1.0], 256**2),
    ]
