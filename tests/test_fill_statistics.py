"""Test that the mean and exact medians used to impute missing values are computed in a single scan."""

import math

import pytest

from reelworks.operators import cleaning
from reelworks.queries import inputs, preparation
from tests.support import assert_same_rows, get_executed_plan, collect_scan_metrics


def test_mean_and_medians_use_single_scan(spark, odd_dir):
    statistics = preparation.fill_statistics(spark, odd_dir)
    assert (
        collect_scan_metrics(statistics).rows
        == inputs.load_raw_records(spark, odd_dir).count()
    )
    assert "Subquery" not in get_executed_plan(statistics)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], (0.0, 0.0, 0)),
        (
            [(1.0, None), (1.0, None), (math.nan, None), (None, None), (7.0, None)],
            (3.0, 0.0, 0),
        ),
        ([(None, -70_000), (None, 0), (None, 70_000), (None, -4)], (0.0, -1.0, -4)),
        ([(math.inf, 5), (-math.inf, 5), (2.0, 2)], (math.nan, 4.0, 5)),
    ],
    ids=["no_rows", "no_counts", "no_scores", "infinite_scores"],
)
def test_means_and_medians_ignore_missing_values_per_column(spark, rows, expected):
    df = spark.createDataFrame(rows, "`a.b` DOUBLE, value INT").coalesce(2)
    actual = cleaning.compute_fill_statistics(
        df, mean=["a.b", "value"], median=["value"]
    )
    assert actual.dtypes == [
        ("a.b_mean", "double"),
        ("value_mean", "double"),
        ("value_median", "int"),
    ]
    assert_same_rows(actual, [expected], tolerance=0)
