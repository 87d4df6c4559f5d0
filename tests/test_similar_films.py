"""Tests for the stored similar-film tables under catalog changes and interrupted updates."""

import math

import pytest

from reelworks import cli
from reelworks.jobs.merging import StoredCatalog
from reelworks.jobs.similar_films import SimilarFilms
from tests.support import assert_same_rows


def create_films_df(spark, genres_by_id: dict[int, str | None]):
    films_df = spark.createDataFrame(
        list(genres_by_id.items()), "movie_id INT, genres STRING"
    ).coalesce(1)
    null_columns = [
        f"string(NULL) AS {name}" for name in ("directors", "countries", "summary")
    ]
    return films_df.selectExpr("*", "movie_id AS rating_count", *null_columns)


def stop(*_, **__):
    raise InterruptedError


def test_similar_command_picks_up_changes_to_initially_empty_catalog(spark, tmp_path):
    catalog_path = str(tmp_path / "catalogue")
    output_path = str(tmp_path / "similar")
    for genres_by_id, expected in [
        ({}, []),
        ({1: "A", 2: "A", 3: "B"}, [(1, 1, 2, 1.0), (2, 1, 1, 1.0)]),
    ]:
        StoredCatalog(spark, catalog_path).films.replace(
            create_films_df(spark, genres_by_id), ["movie_id"]
        )
        cli.main(["similar", catalog_path, output_path])
        assert_same_rows(SimilarFilms(spark, output_path).read(), expected)
