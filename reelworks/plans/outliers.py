"""Detect outlier films within each decade using Tukey's fences on exact quartiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.functions.numbers import bucket
from reelworks.operators.joins import join_lookup
from reelworks.operators.quantiles import exact_quantiles
from reelworks.sources.scratch import materialize

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_GROUP_KEYS = ["decade", "measure"]
# Prevents floating-point rounding from flagging a value that lies exactly on a fence.
_TOLERANCE = 1e-9


def outlier_films(films: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return each film and ``measure`` more than ``iqr_multiplier`` IQRs outside its decade's quartiles.

    The measures are ``rating_score`` and ``collect_ratio`` (``collect_count / rating_count`` for films with ratings).
    Missing and infinite values are excluded; finite out-of-range values are included.
    """
    ratio = F.when(
        F.col("rating_count") > 0, F.col("collect_count") / F.col("rating_count")
    )
    wide = films.select(
        "movie_id",
        bucket("year").alias("decade"),
        "rating_score",
        ratio.alias("collect_ratio"),
    )
    value = F.col("measure_value")
    unpivoted = wide.unpivot(["movie_id", "decade"], None, "measure", "measure_value")
    unpivoted = materialize(unpivoted.where(F.abs(value) < float("inf")))
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    is_outlier = (F.col("q1") - margin - value > _TOLERANCE) | (
        value - (F.col("q3") + margin) > _TOLERANCE
    )
    with_quartiles = join_lookup(
        unpivoted,
        exact_quantiles(unpivoted, "measure_value", _QUARTILES, _GROUP_KEYS),
        _GROUP_KEYS,
    )
    return with_quartiles.where(is_outlier).select(
        "movie_id", "measure", "decade", "measure_value", *_QUARTILES
    )
