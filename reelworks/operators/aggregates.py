"""Grouped counts, means and correlations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.functions.columns import ColumnOrName
from reelworks.functions.numbers import bucket
from reelworks.operators.joins import join_lookup
from reelworks.operators.sequences import running_total
from reelworks.sources.scratch import materialize


def group_stats(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    means: Mapping[str, str],
    count_as: str = "row_count",
    min_count: int = 1,
) -> DataFrame:
    """Count each group's rows and average the columns in ``means``, given as ``{alias: column}``.

    Nulls are excluded from means, but their rows are counted. Groups under ``min_count`` rows are dropped.
    """
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_as),
        *[F.avg(column).alias(alias) for alias, column in means.items()],
    )
    return stats.where(F.col(count_as) >= min_count) if min_count > 1 else stats


def bucket_stats(
    df: DataFrame,
    column: str,
    alias: str,
    means: Mapping[str, str],
    width: int = 10,
    count_as: str = "row_count",
) -> DataFrame:
    """Compute :func:`group_stats` per bucket of a numeric column, in ascending order. Empty buckets are omitted."""
    return group_stats(
        df, [bucket(column, width).alias(alias)], means, count_as
    ).orderBy(alias)


def rank_correlation(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Compute Spearman's ``rank_correlation`` of two non-null columns per key, along with the ``row_count``.

    Ranks are computed once per distinct value, using the average rank for ties, and then joined back
    to the rows. The result is null where either column is constant.
    """
    rows = materialize(
        df.select(
            *keys,
            F.col(x).cast("double").alias("x"),
            F.col(y).cast("double").alias("y"),
        )
    )
    value_counts = (
        rows.unpivot(list(keys), ["x", "y"], "measure", "value")
        .groupBy(*keys, "measure", "value")
        .agg(F.count(F.lit(1)).alias("tied"))
    )
    value_counts = running_total(
        value_counts, "tied", ["value"], [*keys, "measure"], "last_rank"
    )
    ranks = materialize(
        value_counts.withColumn("rank", F.col("last_rank") - (F.col("tied") - 1) / 2)
    )
    for measure in ("x", "y"):
        measure_ranks = ranks.where(F.col("measure") == measure)
        measure_ranks = measure_ranks.select(
            *keys, F.col("value").alias(measure), F.col("rank").alias(f"{measure}_rank")
        )
        rows = join_lookup(rows, measure_ranks, [*keys, measure])

    pearson = F.try_divide(
        F.covar_pop("x_rank", "y_rank"), F.stddev_pop("x_rank") * F.stddev_pop("y_rank")
    )
    clipped = F.when(pearson > 1, 1.0).when(pearson < -1, -1.0).otherwise(pearson)
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"), clipped.alias("rank_correlation")
    )
