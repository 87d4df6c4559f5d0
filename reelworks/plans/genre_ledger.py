"""Incremental genre aggregates that support exact addition and retraction of films.

A running sum of doubles is not reversible: it retains the rounding error from a very large score and
never recovers from an infinite one. Each score is therefore decomposed into an integer multiple of a
power of two, and the multiples are summed as integers per genre and ``unit``. A genre has at most about
2,100 aggregate rows, usually under ten, regardless of the number of films and distinct scores.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.functions.numbers import decompose_double
from reelworks.operators.cleaning import drop_incomplete_rows
from reelworks.operators.lists import explode_values

CONTRIBUTION_COLUMNS = ("genres", "rating_score", "rating_count")
AGGREGATE_KEYS = ("genre", "unit")
AGGREGATE_TYPES = {
    "entries": "long",
    "score_units": "decimal(38,0)",
    "counted_entries": "long",
    "raters": "decimal(38,0)",
}


def aggregate_deltas(changes: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate film change records, where ``sign`` is 1 for an addition and -1 for a retraction.

    A record counts once per entry in its genre list. Records without a score are ignored.
    """
    sign, (unit, multiple) = F.col("sign"), decompose_double("rating_score")
    deltas = explode_values(
        drop_incomplete_rows(changes, ["rating_score"]), "genres", "genre"
    ).select(
        *group_by,
        "genre",
        unit.alias("unit"),
        sign.alias("entries"),
        (sign * multiple).alias("score_units"),
        (sign * F.col("rating_count").isNotNull().cast("int")).alias("counted_entries"),
        (sign * F.coalesce("rating_count", F.lit(0)).cast("long")).alias("raters"),
    )
    return merge_aggregates(deltas, group_by)


def merge_aggregates(aggregates: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    sums = [
        F.sum(F.col(name).cast(dtype)).alias(name)
        for name, dtype in AGGREGATE_TYPES.items()
    ]
    return aggregates.groupBy(*group_by, *AGGREGATE_KEYS).agg(*sums)


def finalize_genre_stats(
    aggregates: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the film count, mean score and mean rating count for each genre with at least one entry."""
    sums = {name: F.sum(name).cast("double") for name in AGGREGATE_TYPES}
    return (
        aggregates.where(F.col("entries") != 0)
        .groupBy(*group_by, "genre")
        .agg(
            F.sum("entries").alias("movie_count"),
            (
                F.sum(F.col("unit") * F.col("score_units").cast("double"))
                / sums["entries"]
            ).alias("avg_rating"),
            F.try_divide(sums["raters"], sums["counted_entries"]).alias(
                "avg_rating_count"
            ),
        )
    )
