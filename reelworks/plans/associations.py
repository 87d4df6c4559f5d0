"""Associations between countries, genres and decades. Each film counts once per label."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelworks import catalog
from reelworks.functions.numbers import bucket
from reelworks.functions.text import labels, append_total_key
from reelworks.operators.aggregates import group_stats
from reelworks.operators.graphs import page_rank
from reelworks.operators.lists import unpivot_lists
from reelworks.plans.reports import MIN_FILMS
from reelworks.sources.scratch import materialize

_MEAN_SCORE = {"avg_rating": "rating_score"}


def catalog_cube(films: DataFrame) -> DataFrame:
    """Return film count and mean score by country, genre and decade, with all subtotals marked by null keys.

    ``CUBE`` over exploded lists would count a film with two genres twice in its country's subtotal.
    Appending the subtotal key to each list instead counts a film once per cube cell.
    """
    exploded = _explode_country_and_genre(films).withColumn(
        "decade", F.explode(append_total_key(F.array(bucket("year"))))
    )
    return group_stats(
        exploded, ["country", "genre", "decade"], _MEAN_SCORE, "movie_count"
    )


def country_genre_affinity(films: DataFrame, min_count: int = MIN_FILMS) -> DataFrame:
    """Compute affinity metrics for country-genre pairs with at least ``min_count`` films.

    ``country_share`` is the genre's share of the country's films, and ``lift`` divides that by its
    share of all films. Films without a country or without a genre are excluded.
    """
    labelled_films = films.where(
        (F.size(labels("countries")) > 0) & (F.size(labels("genres")) > 0)
    )
    # A subtotal is never smaller than its cells, so the threshold keeps every subtotal needed below.
    cube = materialize(
        group_stats(
            _explode_country_and_genre(labelled_films),
            ["country", "genre"],
            _MEAN_SCORE,
            "movie_count",
            min_count,
        )
    )
    is_all_countries = F.col("country").isNull()
    is_all_genres = F.col("genre").isNull()
    country_totals = cube.where(is_all_genres).select(
        "country", F.col("movie_count").alias("country_films")
    )
    genre_totals = cube.where(is_all_countries).select(
        "genre", F.col("movie_count").alias("genre_films")
    )
    grand_total = (
        cube.where(is_all_countries & is_all_genres).select("movie_count").scalar()
    )

    country_share = F.col("movie_count") / F.col("country_films")
    # Each window partition has one row per genre, regardless of the country's film count.
    rank_window = Window.partitionBy("country").orderBy(F.desc("movie_count"), "genre")
    return (
        cube.join(country_totals, "country")
        .join(genre_totals, "genre")
        .select(
            "country",
            "genre",
            "movie_count",
            "avg_rating",
            country_share.alias("country_share"),
            (country_share / (F.col("genre_films") / grand_total)).alias("lift"),
            F.row_number().over(rank_window).alias("rank"),
        )
    )


def cooccurrence_pairs(films: DataFrame) -> DataFrame:
    """Return co-occurrence statistics for genre pairs and co-producing country pairs.

    ``overlap`` is the Jaccard similarity: the number of films with both labels divided by the number with either.
    """
    unpivoted = unpivot_lists(films, ["rating_score"], catalog.MULTI_VALUE_COLUMNS)
    keys = ["column_name", "token_a", "token_b"]
    pairs = materialize(
        group_stats(_label_pairs(unpivoted, "packed"), keys, _MEAN_SCORE, "movie_count")
    )
    self_pairs = pairs.where(F.col("token_a") == F.col("token_b"))
    pairs = pairs.where(F.col("token_a") != F.col("token_b"))
    for token_col in ("token_a", "token_b"):
        label_counts = self_pairs.select(
            "column_name", token_col, F.col("movie_count").alias(f"{token_col}_films")
        )
        pairs = pairs.join(label_counts, ["column_name", token_col])
    union_count = F.col("token_a_films") + F.col("token_b_films") - F.col("movie_count")
    return pairs.select(
        *keys,
        "movie_count",
        "avg_rating",
        (F.col("movie_count") / union_count).alias("overlap"),
    )


def coproduction_centrality(films: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each co-producing country's partner count and PageRank, with edges weighted by shared film count."""
    edges = (
        _label_pairs(films, "countries")
        .where(F.col("token_a") != F.col("token_b"))
        .groupBy(F.col("token_a").alias("a"), F.col("token_b").alias("b"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    return page_rank(edges, damping).select(
        F.col("node").alias("country"),
        F.col("degree").alias("partner_count"),
        F.col("rank").alias("centrality"),
    )


def _explode_country_and_genre(films: DataFrame) -> DataFrame:
    with_country = films.withColumn(
        "country", F.explode(append_total_key(labels("countries")))
    )
    return with_country.withColumn(
        "genre", F.explode(append_total_key(labels("genres")))
    )


def _label_pairs(df: DataFrame, column: str) -> DataFrame:
    """Explode each row's delimited list into all unordered label pairs, including self-pairs."""
    with_labels = df.withColumn("_labels", F.sort_array(labels(column)))
    exploded = with_labels.select(
        "*", F.posexplode("_labels").alias("_index", "token_a")
    )
    return exploded.withColumn(
        "token_b", F.explode(F.slice("_labels", F.col("_index") + 1, F.size("_labels")))
    )
