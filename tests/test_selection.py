"""Tests for exact quantiles and top-k with large k, checked against a sort-based Python reference."""

import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelworks.operators import cleaning, quantiles, ranking, sketches
from reelworks.operators.quantiles import exact_quantiles
from reelworks.operators.ranking import top_per_group
from reelworks.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    disable_coalescing_and_broadcast,
    collect_plan_metrics,
    get_executed_plan,
    collect_rows,
    settings,
)

PERCENTS = {"least": 0, "seventh": 7, "median": 50, "just_above": 51, "greatest": 100}
FRACTIONS = {name: percent / 100 for name, percent in PERCENTS.items()}
VALUE_GENERATORS = {
    "double": lambda rng: rng.choice(
        [rng.gauss(0, 1)] * 20 + [0.5] * 8 + [None, math.nan, math.inf, -math.inf]
    ),
    "bigint": lambda rng: rng.choice(
        [2**63 - 1 - rng.randrange(9000), rng.randrange(9000) - 2**63]
    ),
    "decimal(38,20)": lambda rng: 1 + Decimal(rng.randrange(10**6)).scaleb(-20),
}


def reference_percentiles(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None and value == value:
            groups[key].append(value)
    return [
        (
            key,
            *(
                sorted(values)[max(-(-percent * len(values) // 100), 1) - 1]
                for percent in PERCENTS.values()
            ),
        )
        for key, values in groups.items()
    ]


def generate_rows(data_type: str) -> list[tuple]:
    rng = random.Random(0)
    keys = ["hot"] * 6000 + [None] * 100 + ["one", "two", "two"]
    return [(key, VALUE_GENERATORS[data_type](rng)) for key in keys] + [
        ("no values", None)
    ]


@pytest.mark.parametrize("kind", VALUE_GENERATORS)
def test_quantiles_match_reference_and_preserve_data_type(spark, kind):
    df = spark.createDataFrame(generate_rows(kind), f"value STRING, `a.b` {kind}")
    with disable_coalescing_and_broadcast(spark):
        result_df = exact_quantiles(df, "a.b", FRACTIONS, ["value"])
        assert result_df.dtypes == [
            ("value", "string"),
            *[(name, kind) for name in FRACTIONS],
        ]
        assert_same_rows(
            result_df, reference_percentiles(generate_rows(kind)), tolerance=0
        )


def test_quantiles_are_exact_despite_inaccurate_sketch(spark, monkeypatch):
    quantile = sketches.quantile
    monkeypatch.setattr(
        sketches,
        "quantile",
        lambda value, ranks, error: quantile(value, [0.9] * len(ranks), error),
    )
    df = spark.createDataFrame(generate_rows("double"), "key STRING, x DOUBLE")
    assert_same_rows(
        exact_quantiles(df, "x", FRACTIONS, ["key"]),
        reference_percentiles(generate_rows("double")),
        tolerance=0,
    )


def test_quantiles_sort_only_candidate_range(spark, monkeypatch):
    running_total = quantiles.running_total
    row_counts = []
    monkeypatch.setattr(
        quantiles,
        "running_total",
        lambda df, *args: row_counts.append(df.count()) or running_total(df, *args),
    )
    values_df = spark.range(300_000).select(
        (F.col("id") * 7919 % 300_000 / 2).alias("x")
    )
    assert collect_rows(exact_quantiles(values_df, "x", {"median": 0.5})) == [
        (74_999.5,)
    ]
    assert sum(row_counts) < 0.02 * 300_000


def test_impute_uses_exact_median_for_any_numeric_type(spark):
    rows = [
        (7.5, 2**60 + 1, 3, None),
        (math.nan, 2**60 + 3, 1, None),
        (None, None, None, None),
        (9.0, 2**60, 2, None),
    ]
    df = spark.createDataFrame(
        rows, "rating_score DOUBLE, large BIGINT, small INT, nothing FLOAT"
    )
    expected = [
        (7.5, 2**60 + 1, 3, 0.0),
        (7.5, 2**60 + 3, 1, 0.0),
        (7.5, 2**60 + 1, 2, 0.0),
        (9.0, 2**60, 2, 0.0),
    ]
    assert_same_rows(cleaning.impute(df, median=df.columns), expected)
    assert collect_rows(quantiles.exact_medians(df.limit(0), ["large"])) == [(None,)]


def test_quantiles_reject_string_columns_and_out_of_range_fractions(spark):
    with pytest.raises(TypeError, match="numeric"):
        quantiles.exact_medians(spark.sql("SELECT '7' AS text"), ["text"])
    with pytest.raises(ValueError, match="from 0 to 1"):
        exact_quantiles(spark.range(3), "id", {"median": 50})


def test_large_top_per_group_is_exact_and_prunes_hot_key_before_shuffle(
    spark, monkeypatch
):
    key = F.when(F.col("id") % 100 > 0, 0).when(F.col("id") % 200 == 0, 1).alias("key")
    df = spark.range(400_000, numPartitions=4).select(
        "id", key, (F.col("id") * 7919 % 1000).alias("score")
    )
    plans = []
    monkeypatch.setattr(
        ranking, "materialize", lambda plan: plans.append(plan) or materialize(plan)
    )
    result_df = top_per_group(df, ["key"], [F.desc("score"), "id"], 5000)
    groups = defaultdict(list)
    for row in sorted(collect_rows(df), key=lambda row: (-row[2], row[0])):
        groups[row[1]].append((*row, len(groups[row[1]]) + 1))
    assert_same_rows(
        result_df, [row for group in groups.values() for row in group[:5000]]
    )

    [plan] = plans
    group_shuffle_rows, salted_shuffle_rows = (
        node["shuffleRecordsWritten"] for node in collect_plan_metrics(plan, "Exchange")
    )
    assert (salted_shuffle_rows, group_shuffle_rows) == (
        4 * 10_000 + 4000,
        10_000 + 4000,
    )
    assert "Python" not in get_executed_plan(plan)


def test_top_per_group_detects_over_truncated_salt_buckets(spark):
    rng = random.Random(2)
    rows = [
        (rng.randrange(3), rng.choice([None, *range(60)]), {"a": 1}) for _ in range(300)
    ] + [(9, 1, None)] * 200
    df = spark.createDataFrame(rows, "key INT, score INT, extra MAP<STRING, INT>")
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "3"}):
        result_df = top_per_group(df, ["key"], [F.asc_nulls_last("score")], 30)
    assert_same_rows(
        result_df, top_per_group(df, ["key"], [F.asc_nulls_last("score")], 30)
    )
