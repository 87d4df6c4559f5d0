"""Monitor updates for trending films and for distribution drift between deliveries and the catalogue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelworks import catalog
from reelworks.functions.columns import nan_to_null
from reelworks.operators.dedupe import dedupe
from reelworks.operators.joins import join_lookup
from reelworks.operators.ranking import top_per_group
from reelworks.operators.sequences import running_total
from reelworks.plans.preparation import filter_complete_records, cast_numeric_columns
from reelworks.plans.updates import latest_first
from reelworks.sources.scratch import materialize


def trending_movies(raw_updates: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` films by new ratings per day since their previous observation.

    A film's daily observation is its latest update fetched that day with a positive rating count. The
    window therefore holds one row per day, regardless of how often a film is fetched.
    """
    valid_updates = filter_complete_records(
        cast_numeric_columns(raw_updates),
        [*catalog.CLEANING_REQUIRED_COLUMNS, "fetched_at", "rating_count"],
    )
    rated_updates = valid_updates.where(F.col("rating_count") > 0).withColumn(
        "chart_day", F.col("fetched_at").cast("date")
    )
    film_window = Window.partitionBy("movie_id").orderBy("chart_day")
    gains = (
        dedupe(rated_updates, ["movie_id", "chart_day"], latest_first())
        .withColumn("previous_day", F.lag("chart_day").over(film_window))
        .withColumn(
            "gain", F.col("rating_count") - F.lag("rating_count").over(film_window)
        )
        .withColumn(
            "daily_gain", F.col("gain") / F.datediff("chart_day", "previous_day")
        )
    )
    ranked = top_per_group(
        gains.where(F.col("gain") > 0),
        ["chart_day"],
        [F.desc("daily_gain"), "movie_id"],
        n,
    )
    return ranked.select(
        "chart_day",
        "rank",
        "movie_id",
        "title",
        "rating_count",
        "previous_day",
        "daily_gain",
    )


def delivery_drift(
    films: DataFrame, raw_updates: DataFrame, measures: Sequence[str] = catalog.MEASURES
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` from ``films`` for each daily delivery and measure.

    Each delivery is deduplicated to the latest valid update per film. The largest difference between
    the two CDFs occurs at or just below a delivered value, so the catalogue CDF is looked up only at
    those values instead of being replicated for every day.
    """
    valid_updates = filter_complete_records(
        cast_numeric_columns(raw_updates), catalog.CLEANING_REQUIRED_COLUMNS
    )
    group_keys = ["delivered_on", "column_name"]
    value_keys = ["column_name", "value"]
    delivery_counts = _value_counts(
        dedupe(valid_updates, ["delivered_on", "movie_id"], latest_first()),
        ["delivered_on"],
        measures,
    )
    catalog_counts = _value_counts(films, [], measures)
    points = (
        catalog_counts.union(delivery_counts.select(*value_keys, F.lit(0)))
        .groupBy(*value_keys)
        .agg(F.sum("rows").alias("catalog_rows"))
    )
    catalog_cdf = running_total(
        points, "catalog_rows", ["value"], ["column_name"], "catalog_up_to"
    )
    delivery_cdf = running_total(
        delivery_counts, "rows", ["value"], group_keys, "up_to"
    )

    days = (
        raw_updates.select("delivered_on")
        .distinct()
        .withColumn("column_name", F.explode(F.lit(list(measures))))
    )
    sizes = join_lookup(
        days,
        catalog_counts.groupBy("column_name").agg(F.sum("rows").alias("catalog_n")),
        ["column_name"],
        "left",
    )
    sizes = join_lookup(
        sizes,
        delivery_counts.groupBy(*group_keys).agg(F.sum("rows").alias("delivery_n")),
        group_keys,
        "left",
    )
    sizes = materialize(sizes.fillna(0, ["catalog_n", "delivery_n"]))

    def cdf_diff(delivery_count: Column, catalog_count: Column) -> Column:
        return F.abs(
            F.try_divide(delivery_count, "delivery_n")
            - F.try_divide(catalog_count, "catalog_n")
        )

    delivery_cumsum = F.col("up_to")
    catalog_cumsum = F.col("catalog_up_to")
    max_diff = F.greatest(
        cdf_diff(delivery_cumsum, catalog_cumsum),
        cdf_diff(
            delivery_cumsum - F.col("rows"), catalog_cumsum - F.col("catalog_rows")
        ),
    )
    joined_cdfs = join_lookup(
        join_lookup(delivery_cdf, catalog_cdf, value_keys), sizes, group_keys
    )
    distances = joined_cdfs.groupBy(*group_keys).agg(F.max(max_diff).alias("distance"))
    return join_lookup(sizes, distances, group_keys, "left")


def _value_counts(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    values = [
        nan_to_null(F.col(name).cast("double"), "double").alias(name)
        for name in measures
    ]
    non_null = df.unpivot(list(keys), values, "column_name", "value").where(
        F.col("value").isNotNull()
    )
    return materialize(
        non_null.groupBy(*keys, "column_name", "value").agg(
            F.count(F.lit(1)).alias("rows")
        )
    )
