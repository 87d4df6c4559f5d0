"""Catalogue trends by year and decade. Each film counts once per label."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.functions.numbers import bucket
from reelworks.functions.text import labels, append_total_key
from reelworks.operators.aggregates import group_stats
from reelworks.operators.sequences import running_total
from reelworks.sources.scratch import materialize

DECADE = 10


def genre_decade_trend(films: DataFrame) -> DataFrame:
    """Compute the film count, mean score, decade share and previous decade's count per genre and decade."""
    entries = films.select(
        F.explode(append_total_key(labels("genres"))).alias("genre"),
        bucket("year", DECADE).alias("decade"),
        "rating_score",
    )
    stats = materialize(
        group_stats(
            entries, ["genre", "decade"], {"avg_rating": "rating_score"}, "movie_count"
        )
    )
    decade_totals = stats.where(F.col("genre").isNull()).select(
        "decade", F.col("movie_count").alias("decade_count")
    )
    previous_counts = stats.select(
        "genre",
        (F.col("decade") + DECADE).alias("decade"),
        F.col("movie_count").alias("previous_count"),
    )
    return (
        stats.where(F.col("genre").isNotNull())
        .join(decade_totals, "decade")
        .join(previous_counts, ["genre", "decade"], "left")
        .select(
            "genre",
            "decade",
            "movie_count",
            "avg_rating",
            (F.col("movie_count") / F.col("decade_count")).alias("decade_share"),
            F.coalesce("previous_count", F.lit(0)).alias("previous_count"),
        )
    )


def yearly_trend(films: DataFrame, window_years: int = 5) -> DataFrame:
    """Compute each year's film count, mean score, moving average over ``window_years`` and cumulative count.

    Each year's totals are exploded to every year whose trailing window includes it, so the moving
    average uses a group-by instead of an unpartitioned window over all years.
    """
    yearly_totals = films.groupBy("year").agg(
        F.count(F.lit(1)).alias("films"), F.sum("rating_score").alias("scores")
    )
    yearly_totals = running_total(yearly_totals, "films", ["year"], name="films_so_far")
    exploded = yearly_totals.withColumn(
        "age", F.explode(F.lit(list(range(window_years))))
    )

    def get_year_value(name: str):
        return F.max(F.when(F.col("age") == 0, F.col(name)))

    trend = exploded.groupBy(
        (F.col("year").cast("long") + F.col("age")).alias("year")
    ).agg(
        get_year_value("films").alias("movie_count"),
        (get_year_value("scores") / get_year_value("films")).alias("avg_rating"),
        (F.sum("scores") / F.sum("films")).alias("moving_avg_rating"),
        get_year_value("films_so_far").alias("cumulative_count"),
    )
    return trend.where(F.col("movie_count").isNotNull()).withColumn(
        "year", F.col("year").cast("int")
    )
