"""Distributed medians and quantiles that never collect a whole column or group in one task or on the driver."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from reelworks.functions.columns import as_column, nan_to_null
from reelworks.operators import sketches
from reelworks.operators.joins import join_lookup, semi_join
from reelworks.operators.sequences import running_total
from reelworks.sources.scratch import materialize

# Half-width of the bracket around each target rank, as a fraction of the group's rows.
DEFAULT_MARGIN = 0.005

_PAGE_BITS = 16
_32_BIT_TYPES = ("tinyint", "smallint", "int")


def approx_medians(
    df: DataFrame, columns: Sequence[str], relative_error: float
) -> DataFrame:
    """Return one row with a value from each column whose rank is within ``relative_error`` of the median."""
    dtypes = dict(df.dtypes)
    medians = {
        name: sketches.quantile(nan_to_null(name, dtypes[name]), 0.5, relative_error)
        for name in columns
    }
    return sketches.aggregate_in_stages(df, [], medians).withColumns(
        {name: as_column(name).cast(dtypes[name]) for name in columns}
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    keys: Sequence[str] = (),
    margin: float = DEFAULT_MARGIN,
) -> DataFrame:
    """For each ``{alias: q}``, return the value at rank ``ceil(q * n)`` in every group with n > 0 values.

    Accepts any numeric type and preserves it. Null and NaN values are ignored, duplicates count separately,
    q = 0 returns the minimum, and null is a valid grouping key.

    Based on Floyd-Rivest selection (1975). The first pass sketches each group to find a bracket around every
    target rank. The second counts rows per gap between brackets, and per value inside them. Only these few
    buckets are sorted, using a distributed sort. Sketch error cannot affect the result: a group whose target
    rank falls outside its brackets is recomputed without them.
    """
    if not probabilities or not all(
        0 <= probability <= 1 for probability in probabilities.values()
    ):
        raise ValueError(f"quantiles need fractions from 0 to 1: {probabilities}")
    if not isinstance(df.schema[column].dataType, NumericType):
        raise TypeError(f"quantiles need a numeric column: {column}")
    group_key = F.struct(*map(as_column, keys)) if keys else F.lit(0)
    value = nan_to_null(column, dict(df.dtypes)[column])
    values = df.select(group_key.alias("group"), value.alias("value")).where(
        F.col("value").isNotNull()
    )
    result = _select_quantiles(
        _assign_brackets(values, sorted(probabilities.values()), margin), probabilities
    )
    inexact_groups = result.where(~F.col("is_exact"))
    if not inexact_groups.isEmpty():
        recomputed = _select_quantiles(
            semi_join(values, inexact_groups, ["group"]).withColumn(
                "gap", F.lit(None).cast("int")
            ),
            probabilities,
        )
        result = result.where("is_exact").union(recomputed)
    return result.select(*(["group.*"] if keys else []), "quantiles.*")


def exact_medians(
    df: DataFrame, columns: Sequence[str], mean: Sequence[str] = ()
) -> DataFrame:
    """Return one row with the lower median of each numeric column, ignoring NaN, or null if it has no values.

    The medians are preceded by a ``<column>_mean`` for each column in ``mean``, computed in the same scan
    as the 32-bit medians.
    """
    dtypes = dict(df.dtypes)
    int32_columns = [name for name in columns if dtypes[name] in _32_BIT_TYPES]
    median_subqueries = {
        name: exact_quantiles(df, name, {"median": 0.5}).scalar()
        for name in columns
        if name not in int32_columns
    }
    mean_inputs = {
        f"_mean_{index}": nan_to_null(name, dtypes[name])
        for index, name in enumerate(mean)
    }
    if int32_columns:
        result = _paged_medians(df, int32_columns, mean_inputs)
    elif mean_inputs:
        result = df.agg(
            *[F.avg(value).alias(alias) for alias, value in mean_inputs.items()]
        )
    else:
        result = df.sparkSession.range(1, numPartitions=1)
    means = [
        F.col(alias).alias(f"{name}_mean")
        for alias, name in zip(mean_inputs, mean, strict=True)
    ]
    return result.select(
        *means,
        *[median_subqueries.get(name, as_column(name)).alias(name) for name in columns],
    )


def _assign_brackets(
    values: DataFrame, probabilities: list[float], margin: float
) -> DataFrame:
    """Tag each value with the index of its ``gap`` between brackets, or null if it is inside a bracket."""
    ranks = [
        min(max(probability + sign * margin, 0.0), 1.0)
        for probability in probabilities
        for sign in (-1, 1)
    ]
    aggregates = {"edges": sketches.quantile(F.col("value"), ranks, 2 * margin)}
    brackets = materialize(sketches.aggregate_in_stages(values, ["group"], aggregates))
    # Casting wider types to double preserves their order, so the rounding can only widen a bracket.
    double_value = F.col("value").cast("double")
    edges = [F.col("edges")[index] for index in range(len(ranks))]
    in_bracket = reduce(
        Column.__or__, map(double_value.between, edges[::2], edges[1::2])
    )
    gap = F.when(
        ~in_bracket,
        sum((double_value > upper_edge).cast("int") for upper_edge in edges[1::2]),
    )
    return join_lookup(values, brackets, ["group"]).select(
        "group", "value", gap.alias("gap")
    )


def _select_quantiles(
    values: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``quantiles``, with ``is_exact`` true if they all fall in single-value buckets."""
    bracketed_value = F.when(F.col("gap").isNull(), F.col("value")).alias("inside")
    bucket_stats = (
        F.count(F.lit(1)).alias("rows"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    buckets = materialize(
        values.groupBy("group", "gap", bracketed_value)
        .agg(*bucket_stats)
        .drop("gap", "inside")
    )
    group_sizes = buckets.groupBy("group").agg(F.sum("rows").alias("size"))
    ranked_buckets = join_lookup(
        running_total(buckets, "rows", ["least"], ["group"], "last_place"),
        group_sizes,
        ["group"],
    )
    rank_range = F.col("last_place") - F.col("rows") + 1, F.col("last_place")
    contains_rank = {
        name: _quantile_position(probability).between(*rank_range)
        for name, probability in probabilities.items()
    }
    quantiles = F.struct(
        *[
            F.min(F.when(condition, F.col("least"))).alias(name)
            for name, condition in contains_rank.items()
        ]
    )
    is_exact = F.bool_and(F.col("least") == F.col("greatest"))
    grouped_matches = ranked_buckets.where(
        reduce(Column.__or__, contains_rank.values())
    ).groupBy("group")
    return materialize(
        grouped_matches.agg(quantiles.alias("quantiles"), is_exact.alias("is_exact"))
    )


def _quantile_position(probability: float) -> Column:
    """Return ``ceil(probability * size)``, at least 1, in exact arithmetic. With doubles, 0.07 * 100 exceeds 7."""
    ratio = Fraction(probability).limit_denominator(10**9)
    size = F.col("size").cast("decimal(20,0)")
    rounded_up = F.call_function(
        "div",
        size * ratio.numerator + (ratio.denominator - 1),
        F.lit(ratio.denominator),
    )
    return F.greatest(rounded_up, F.lit(1))


def _paged_medians(
    df: DataFrame, columns: Sequence[str], mean_inputs: Mapping[str, Column]
) -> DataFrame:
    """Return one row with the lower medians of integer columns of up to 32 bits, using a single scan.

    Value counts are summed per page, a range of 65,536 consecutive values. The page totals identify
    the page containing the median, and only that page is searched. A 32-bit column has at most
    65,536 pages, so both windows are bounded regardless of data size.

    The means of ``mean_inputs`` are computed on an extra constant column, whose single group covers all rows.
    """
    values = F.array(*map(as_column, columns), F.lit(0 if mean_inputs else None))
    means = [
        F.avg(F.when(F.col("column_no") == len(columns), F.col(alias))).alias(alias)
        for alias in mean_inputs
    ]
    value_counts = (
        df.withColumns(dict(mean_inputs))
        .select(F.posexplode(values).alias("column_no", "value"), *mean_inputs)
        .where(F.col("value").isNotNull())
        .groupBy("column_no", "value")
        .agg(F.count(F.lit(1)).alias("rows"), *means)
        .withColumn("page", F.shiftright("value", _PAGE_BITS))
    )
    column_window = Window.partitionBy("column_no")
    median_rank = F.shiftright(F.sum("rows").over(column_window) + 1, 1)
    rows_before = F.sum("rows").over(column_window.orderBy("page")) - F.col("rows")
    median_pages = (
        value_counts.groupBy("column_no", "page")
        .agg(
            F.sum("rows").alias("rows"),
            *[F.min(alias).alias(f"page{alias}") for alias in mean_inputs],
        )
        .withColumn("place_in_page", median_rank - rows_before)
        .where(F.col("place_in_page").between(1, F.col("rows")))
        .withColumn("wanted", F.struct("column_no", "page"))
        .drop("column_no", "page", "rows")
    )
    # Broadcast one row per column. Both uses of value_counts share a scan only if their plans match, so join on a
    # struct, for which Spark adds no null filter to this side, and read the means from both sides.
    candidates = (
        value_counts.join(
            F.broadcast(median_pages),
            F.struct("column_no", "page").eqNullSafe(F.col("wanted")),
        )
        .withColumn("place", F.sum("rows").over(column_window.orderBy("value")))
        .where(F.col("place") >= F.col("place_in_page"))
    )
    medians = [
        F.min(F.when(F.col("column_no") == i, F.col("value"))).alias(name)
        for i, name in enumerate(columns)
    ]
    return candidates.agg(
        *medians,
        *[
            F.min(F.coalesce(alias, f"page{alias}")).alias(alias)
            for alias in mean_inputs
        ],
    )
