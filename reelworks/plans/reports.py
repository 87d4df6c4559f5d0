"""Standard catalogue reports.

List entries are counted as is, without trimming or deduplication within a film. Every sort order
ends with a tiebreaker, so results do not depend on input order or partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.functions.numbers import round_half_up
from reelworks.operators.aggregates import bucket_stats, group_stats
from reelworks.operators.lists import explode_labels, explode_pairs, explode_values
from reelworks.operators.ranking import preview_and_count, top_k, top_per_group

MIN_FILMS = 20

_MEANS = {"avg_rating": "rating_score", "avg_rating_count": "rating_count"}
_DECIMALS = {"avg_rating": 2, "avg_rating_count": 0}
_DISPLAY_COLUMNS = ("title", "year", "rating_score", "rating_count")


def ranking_order() -> list[Column]:
    """Return the sort order for ranking films: highest score, then highest rating count, then lowest id."""
    return [
        F.desc("rating_score"),
        F.desc_nulls_last("rating_count"),
        F.asc("movie_id"),
    ]


def genre_size_order() -> list[Column]:
    return [F.desc("movie_count"), F.asc("genre")]


def overview(films: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` films with the lowest ids, each with the catalogue's total ``film_count``."""
    return preview_and_count(
        films.select("movie_id", *_DISPLAY_COLUMNS, "genres", "countries"),
        n,
        ["movie_id"],
        "film_count",
    )


def genre_means(films: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` largest genres with their unrounded mean score and mean rating count."""
    stats = group_stats(
        explode_values(films, "genres", "genre"), ["genre"], _MEANS, "movie_count"
    )
    return top_k(stats, genre_size_order(), k)


def genre_stats(films: DataFrame, k: int = 10) -> DataFrame:
    """Return :func:`genre_means` rounded for display, excluding films with an empty genre list."""
    return _round_stats(genre_means(films.where(F.col("genres") != ""), k))


def most_rated(films: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` films by rating count."""
    candidates = films.where(F.col("rating_count").isNotNull()).select(
        "movie_id", *_DISPLAY_COLUMNS, "genres", "countries"
    )
    return top_k(candidates, [F.desc("rating_count"), "movie_id"], k).drop("movie_id")


def decade_trend(films: DataFrame) -> DataFrame:
    """Compute the film count, mean score and mean rating count per decade, oldest first."""
    return _round_stats(
        bucket_stats(films, "year", "decade", _MEANS, count_as="movie_count")
    )


def country_top_movies(films: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` films per country. A co-production is ranked in each of its countries."""
    entries = explode_values(films, "countries", "country", drop_empty=True)
    top_films = top_per_group(
        entries.select("movie_id", *_DISPLAY_COLUMNS, "country"),
        ["country"],
        ranking_order(),
        n,
    )
    return top_films.drop("movie_id").orderBy("country", "rank")


def genre_longlists(films: DataFrame, n: int = 5000) -> DataFrame:
    """Return the top ``n`` distinct films per genre, for listing pages that need a large ``n``."""
    entries = explode_labels(films, "genres", "genre").select(
        "genre", "movie_id", *_DISPLAY_COLUMNS
    )
    return top_per_group(entries, ["genre"], ranking_order(), n).select(
        "genre", "rank", "movie_id", *_DISPLAY_COLUMNS
    )


def country_genre_pairs(films: DataFrame, min_count: int = MIN_FILMS) -> DataFrame:
    """Return each country-genre pair that occurs at least ``min_count`` times, with its mean score."""
    pairs = explode_pairs(films, {"countries": "country", "genres": "genre"})
    return _round_stats(
        group_stats(
            pairs,
            ["country", "genre"],
            {"avg_rating": "rating_score"},
            "movie_count",
            min_count,
        )
    )


def country_genre_stats(
    films: DataFrame, min_count: int = MIN_FILMS, k: int = 20
) -> DataFrame:
    """Return the ``k`` most frequent :func:`country_genre_pairs`, breaking ties by the higher rounded score."""
    order_by = [F.desc("movie_count"), F.desc("avg_rating"), "country", "genre"]
    return top_k(country_genre_pairs(films, min_count), order_by, k)


def _round_stats(stats: DataFrame) -> DataFrame:
    return stats.withColumns(
        {
            name: round_half_up(name, decimals)
            for name, decimals in _DECIMALS.items()
            if name in stats.columns
        }
    )
