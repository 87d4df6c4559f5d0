"""Test catalog history and monitoring across daily updates, using synthetic records that can be verified by hand."""

import math
import random
import sys
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException

from reelworks.functions.numbers import decompose_double
from reelworks.jobs.history import CatalogHistory
from reelworks.plans import monitoring, outliers, preparation
from reelworks.sources.stored import StoredTable
from reelworks.sources.tables import SCHEMAS
from tests.support import (
    assert_same_rows,
    disable_coalescing_and_broadcast,
    collect_plan_metrics,
    collect_rows,
    collect_scan_metrics,
)

FILM = {"title": "A", "year": "2000", "genres": "a"}


def day(day_of_month: int | None) -> date | None:
    return day_of_month and date(2025, 3, day_of_month)


def create_films_df(spark, rows: list[dict]):
    records = [
        FILM | {"src_order": n, "movie_id": str(n)} | row
        for n, row in enumerate(rows, 1)
    ]
    return preparation.usable_films(
        preparation.cast_numeric_columns(
            spark.createDataFrame(records, SCHEMAS["movies_raw"])
        )
    )


def create_fetches_df(spark, rows: list[tuple]):
    """Create a DataFrame of updates from (update ID, delivery day, fetch day, movie ID, field overrides) tuples."""
    records = [
        FILM
        | {
            "update_id": update_id,
            "delivered_on": day(delivery_day),
            "fetched_at": fetch_day and datetime(2025, 3, fetch_day),
        }
        | {"movie_id": str(movie_id), **overrides}
        for update_id, delivery_day, fetch_day, movie_id, overrides in rows
    ]
    return spark.createDataFrame(records, SCHEMAS["movie_updates"])


def test_decompose_double_is_exact(spark):
    rng = random.Random(0)
    boundaries = [2.0**exponent for exponent in (-1074, -1022, -1, 0, 3, 53, 1023)]
    values = [
        0.0,
        -0.1,
        sys.float_info.max,
        *boundaries,
        *(math.nextafter(boundary, 0) for boundary in boundaries),
    ]
    values += [
        math.ldexp(rng.uniform(-1, 1), rng.randint(-1074, 1023)) for _ in range(500)
    ]
    df = spark.createDataFrame([(value,) for value in values], "x DOUBLE")
    for value, scale, significand in collect_rows(
        df.select("x", *decompose_double("x"))
    ):
        assert (
            Fraction(scale) * significand == Fraction(value)
            and abs(significand) < 2**57
        )


def test_rebuild_produces_expected_versions_and_genre_metrics(spark, tmp_path):
    films = create_films_df(
        spark, [{"rating_score": "6", "rating_count": "10"}, {"rating_score": "0.1"}]
    )
    infinite_score_fetch = (1, 2, 2, 1, {"rating_score": "inf", "genres": "a/b"})
    fetches = [
        *[infinite_score_fetch] * 2,
        (2, 3, 1, 1, {"rating_score": "1"}),
        (3, 4, 4, "no id", {}),
        (4, 6, 5, 1, {"rating_score": "2"}),
        (5, 6, 5, 1, {"rating_score": None}),
        (6, 6, None, 3, {"rating_score": "8", "genres": "c/c", "rating_count": "4"}),
    ]
    history = CatalogHistory(spark, str(tmp_path))
    history.rebuild(films, create_fetches_df(spark, fetches))
    versions = [
        (1, None, None, 2),
        (1, 1, 2, 6),
        (1, 5, 6, None),
        (2, None, None, None),
        (3, 6, 6, None),
    ]
    assert_same_rows(
        history.versions.read().select(
            "movie_id", "update_id", "valid_from", "valid_to"
        ),
        [
            (movie_id, update_id, day(valid_from), day(valid_to))
            for movie_id, update_id, valid_from, valid_to in versions
        ],
    )
    unchanged_metrics = [
        (day(n), *genre, math.inf, None)
        for n in (2, 3, 4)
        for genre in (("a", 2), ("b", 1))
    ]
    latest_metrics = [(day(6), "a", 1, 0.1, None), (day(6), "c", 2, 8.0, 4.0)]
    assert_same_rows(
        history.genre_figures.read(), unchanged_metrics + latest_metrics, tolerance=0
    )
    for as_of_day, scores in {
        1: [6.0, 0.1],
        5: [math.inf, 0.1],
        6: [None, 0.1, 8.0],
    }.items():
        assert_same_rows(
            history.as_of(day(as_of_day)).select("movie_id", "rating_score"),
            list(enumerate(scores, 1)),
        )
    assert collect_scan_metrics(history.as_of(day(1))).files == 1


def test_initial_catalog_is_shuffled_and_sorted_only_for_deduplication(
    spark, tmp_path, monkeypatch
):
    original_write = StoredTable._write
    shuffle_record_counts = []
    sort_counts = []

    def spy_write(table, df, *args):
        if "summary" in df.columns:
            shuffle_record_counts.extend(
                metrics["shuffleRecordsWritten"]
                for metrics in collect_plan_metrics(df, "Exchange")
            )
            sort_counts.append(
                sum(
                    "sortTime" in metrics
                    for metrics in collect_plan_metrics(df, "Sort")
                )
            )
        return original_write(table, df, *args)

    monkeypatch.setattr(StoredTable, "_write", spy_write)
    history = CatalogHistory(spark, str(tmp_path))
    with disable_coalescing_and_broadcast(spark):
        history.rebuild(
            create_films_df(spark, [{}] * 1000),
            create_fetches_df(spark, [(n, 2, 1, 7, {}) for n in range(500)]),
        )
    assert 1000 < sum(shuffle_record_counts) < 1100
    # Deduplication sorts once before its shuffle and once after.
    assert sort_counts[0] == 2
    assert history.versions.read().count() == 1001


def test_rebuild_handles_duplicate_films_and_null_fetch_metadata(spark, tmp_path):
    films = create_films_df(
        spark, [{}, {}, {}, {"genres": None}, {"movie_id": None}, {"movie_id": "4"}]
    )
    fetches = [
        (1, None, 1, 1, {}),
        (2, 3, 2, 1, {}),
        (None, 2, None, 2, {}),
        (None, 4, 1, 2, {}),
        (None, 2, None, 3, {}),
        (3, 2, 1, 4, {"title": None}),
        (None, 2, None, 9, {}),
        (None, 3, None, 9, {}),
        (4, 4, None, 9, {}),
    ]
    history = CatalogHistory(spark, str(tmp_path))
    history.rebuild(films.union(films), create_fetches_df(spark, fetches))
    versions = [
        (1, 1, None, 3),
        (1, 2, 3, None),
        (2, None, None, 4),
        (2, None, 4, None),
        (3, None, None, None),
    ]
    versions += [(4, None, None, None), (9, None, 2, 4), (9, 4, 4, None)]
    assert_same_rows(
        history.versions.read().select(
            "movie_id", "update_id", "valid_from", "valid_to"
        ),
        [
            (movie_id, update_id, day(valid_from), day(valid_to))
            for movie_id, update_id, valid_from, valid_to in versions
        ],
    )


def test_replace_in_parts_is_atomic(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace_in_parts([spark.range(2), spark.range(0), spark.range(2, 3)])
    with pytest.raises(PySparkException, match="stopped"):
        table.replace_in_parts(
            [spark.range(9), spark.range(1).where("raise_error('stopped') IS NULL")]
        )
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


def test_trending_movies_ranks_by_daily_rating_count_gain(spark):
    counts_by_movie = {
        1: [(1, 100), (4, 120), (4, 130), (5, 125), (6, 126)],
        2: [(3, 5), (4, 15), (5, 0), (6, 55), (None, 900)],
        3: [(4, 7000)],
    }
    rows = [
        (fetch_day, movie_id, {"rating_count": str(count)})
        for movie_id, counts in counts_by_movie.items()
        for fetch_day, count in counts
    ]
    rankings = monitoring.trending_movies(
        create_fetches_df(spark, [(n, 9, *row) for n, row in enumerate(rows)] * 2)
    )
    expected = [
        (4, 1, 1, 130, 1, 10.0),
        (4, 2, 2, 15, 3, 10.0),
        (6, 1, 2, 55, 4, 20.0),
        (6, 2, 1, 126, 5, 1.0),
    ]
    assert_same_rows(
        rankings.drop("title"),
        [
            (day(fetch_day), *rest, day(previous_day), gain)
            for fetch_day, *rest, previous_day, gain in expected
        ],
    )


def test_delivery_drift_matches_expected_values(spark):
    films = create_films_df(
        spark, [{"rating_score": score} for score in ("2", "4", "6", "8", "NaN")]
    )
    scores = [
        (1, 7, "1"),
        (1, 7, "8"),
        (1, 8, "9"),
        (2, 7, "4"),
        (2, 8, "8"),
        (3, "no id", "5"),
    ]
    fetches = [
        (n, delivery_day, 1, movie_id, {"rating_score": score})
        for n, (delivery_day, movie_id, score) in enumerate(scores)
    ]
    drift = monitoring.delivery_drift(
        films, create_fetches_df(spark, fetches), ["rating_score"]
    )
    assert_same_rows(
        drift.drop("column_name"),
        [(day(1), 4, 2, 0.75), (day(2), 4, 2, 0.25), (day(3), 4, 0, None)],
    )


def test_detects_outliers_outside_iqr_bounds(spark):
    # The quartiles are 5, 6 and 7, so the 1.5 * IQR outlier bounds are 2 and 10.
    scores = [
        {"rating_score": score}
        for score in ("1.9", "5", "5", "6", "7", "7", "10", "10.1", "inf", "NaN")
    ]
    ratios = [
        {"year": "1999", "rating_count": n, "collect_count": "8"}
        for n in ("4", "4", "4", "1", "0")
    ]
    expected = [
        (movie_id, "rating_score", 2000, score, 5.0, 6.0, 7.0)
        for movie_id, score in ((1, 1.9), (8, 10.1))
    ]
    actual = outliers.outlier_films(create_films_df(spark, scores + ratios))
    assert_same_rows(
        actual, [*expected, (14, "collect_ratio", 1990, 8.0, 2.0, 2.0, 2.0)]
    )
