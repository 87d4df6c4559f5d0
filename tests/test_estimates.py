"""Test that approximate queries stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelworks import catalog
from reelworks.operators import profiling
from reelworks.operators.words import frequent_words
from reelworks.queries import quality, reports, streams, words
from tests.support import collect_rows, run_duckdb


def is_present(value) -> bool:
    return value is not None and not (isinstance(value, float) and math.isnan(value))


def query_sorted_values(data_dir: str, statement: str) -> list:
    return sorted(
        value
        for (value,) in collect_rows(run_duckdb(data_dir, statement))
        if is_present(value)
    )


def assert_approx_quantile(estimate, values: list, quantile: float) -> None:
    """Assert that the estimate occurs in ``values`` within one percent of the target rank."""
    if not values:
        assert estimate is None
        return
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    tolerance = 0.01 * len(values) + 1
    assert min_rank <= max_rank, "the estimate is not one of the values"
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def assert_approx_count(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_quantile_profile(spark, data_dir):
    actual = collect_rows(quality.approx_quantile_profile(spark, data_dir))
    assert [(name, percentile) for name, percentile, *_ in actual] == [
        (name, percentile)
        for name in catalog.MEASURES
        for percentile in (5, 25, 50, 75, 95)
    ]
    values = {
        name: query_sorted_values(data_dir, f"SELECT {name} FROM typed")
        for name in catalog.MEASURES
    }
    for name, percentile, n, estimate in actual:
        assert n == len(values[name])
        assert_approx_quantile(estimate, values[name], percentile / 100)


def test_quantiles_stay_accurate_after_merging_many_sketches(spark):
    numbers = spark.range(200_000, numPartitions=64).select(
        (F.col("id") * F.col("id")).alias("square")
    )
    for _, percentile, n, estimate in collect_rows(
        profiling.quantile_profile(numbers, ["square"])
    ):
        assert abs(estimate**0.5 - n * percentile / 100) <= 0.01 * n


def test_distinct_counts_stay_accurate_after_merging_many_sketches(spark):
    numbers = spark.range(400_000, numPartitions=64).select(
        (F.col("id") % 150_000).alias("n")
    )
    [(_, non_missing_count, estimate)] = collect_rows(
        profiling.distinct_profile(numbers, ["n"])
    )
    assert non_missing_count == 400_000
    assert_approx_count(estimate, 150_000)


def test_distinct_profile(spark, data_dir):
    actual = collect_rows(quality.approx_distinct_profile(spark, data_dir))
    assert [name for name, *_ in actual] == list(catalog.COLUMNS)
    for name, non_missing_count, estimate in actual:
        values = query_sorted_values(data_dir, f"SELECT {name} FROM typed")
        assert non_missing_count == len(values) >= estimate
        assert_approx_count(estimate, len(set(values)))


def assert_frequency_estimates(
    estimates: dict[str, int], exact: dict[str, int]
) -> None:
    total = sum(exact.values())
    assert {word for word, count in exact.items() if count >= 0.001 * total} <= set(
        estimates
    )
    for word, estimate in estimates.items():
        assert exact[word] >= 0.0008 * total
        assert abs(estimate - exact[word]) <= 0.0001 * total


def test_frequent_words(spark, data_dir):
    exact = dict(collect_rows(run_duckdb(data_dir, "SELECT * FROM word_counts")))
    assert_frequency_estimates(
        dict(collect_rows(words.frequent_words(spark, data_dir))), exact
    )


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    total = 2_000_000
    word = F.when(
        F.col("id") % 7 == 0, F.floor(F.sqrt(F.col("id") % 49_000))
    ).otherwise(-F.col("id"))
    lines = spark.range(total, numPartitions=5).select(
        word.cast("string").alias("text")
    )
    exact = Counter(lines.toArrow()["text"].to_pylist())
    estimates = dict(collect_rows(frequent_words(lines, "text")))
    assert estimates
    assert_frequency_estimates(estimates, exact)


def test_frequent_words_rejects_error_too_large_for_threshold(spark):
    with pytest.raises(ValueError, match="error must be"):
        frequent_words(
            spark.range(1).selectExpr("'a' AS text"),
            "text",
            min_share=0.01,
            error=0.005,
        )


def test_daily_clients(spark, data_dir):
    statement = """
        SELECT received_at::DATE, count(DISTINCT client_ip) FROM ping_requests
        WHERE received_at IS NOT NULL AND client_ip IS NOT NULL GROUP BY 1
    """
    exact = dict(collect_rows(run_duckdb(data_dir, statement)))
    estimates = dict(collect_rows(streams.stream_daily_clients(spark, data_dir)))
    assert estimates.keys() == exact.keys()
    for day, estimate in estimates.items():
        assert_approx_count(estimate, exact[day])
