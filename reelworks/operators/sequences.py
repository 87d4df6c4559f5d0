"""Row numbers, running totals and consecutive runs over groups of any size.

A window function would send each group, or the whole table, to one task. These operators range-partition
the rows evenly instead, so a large group spans many tasks, and add an offset from the preceding
partitions. The partitions are materialized first: Spark samples the data to choose range boundaries,
so a recomputation after executor loss could otherwise partition the rows differently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelworks.functions.columns import ColumnOrName
from reelworks.operators.joins import join_lookup
from reelworks.sources.scratch import materialize


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    keys: Sequence[str] = (),
    name: str = "row_no",
) -> DataFrame:
    """Add consecutive row numbers per key, starting at 1. ``order_by`` should end in a unique column."""
    return add_row_numbers_presorted(df.orderBy(*keys, *order_by), keys, name)


def add_row_numbers_presorted(
    sorted_df: DataFrame, keys: Sequence[str] = (), name: str = "row_no"
) -> DataFrame:
    """Add row numbers to a DataFrame that is already sorted, with ``keys`` as the leading sort columns."""
    partitioned = _materialize_with_partition_ids(sorted_df)
    partition_stats = partitioned.groupBy("_slice", *keys).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_first")
    )
    offsets = partition_stats.select(
        "_slice",
        *keys,
        (_sum_prior_partitions("_rows", keys) + 1 - F.col("_first")).alias("_shift")
    )
    # Without keys there is one row per partition, so broadcasting is safe. With keys, materialize to measure the size.
    offsets = materialize(offsets) if keys else F.broadcast(offsets)
    numbered = join_lookup(partitioned, offsets, ["_slice", *keys]).withColumn(
        name, F.col("_place") + F.col("_shift")
    )
    return numbered.drop("_slice", "_place", "_shift")


def running_total(
    df: DataFrame,
    value: str,
    order_by: Sequence[ColumnOrName],
    keys: Sequence[str] = (),
    name: str = "running_total",
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key, including the current row. ``value`` must not be null."""
    partitioned = _materialize_with_partition_ids(df.orderBy(*keys, *order_by))
    partition_sums = partitioned.groupBy("_slice", *keys).agg(
        F.sum(value).alias("_sum")
    )
    offsets = partition_sums.select(
        "_slice", *keys, _sum_prior_partitions("_sum", keys).alias("_carried")
    )
    local_total = F.sum(value).over(
        Window.partitionBy("_slice", *keys).orderBy("_place")
    )
    with_totals = join_lookup(partitioned, offsets, ["_slice", *keys]).withColumn(
        name, F.col("_carried") + local_total
    )
    return with_totals.drop("_slice", "_place", "_carried")


def label_runs(
    df: DataFrame, row_number_col: str, keys: Sequence[str] = (), name: str = "run"
) -> DataFrame:
    """Assign an id to each run of consecutive ``row_number_col`` values within a key (gaps and islands)."""
    ranked = add_row_numbers(df, [*keys, row_number_col], name="_rank")
    return ranked.withColumn(name, F.col(row_number_col) - F.col("_rank")).drop("_rank")


def _materialize_with_partition_ids(sorted_df: DataFrame) -> DataFrame:
    return materialize(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )


def _sum_prior_partitions(column: str, keys: Sequence[str]) -> Column:
    """Sum ``column`` per key over the preceding partitions. The window has at most one row per range partition."""
    # Without keys, all partitions form one group. An always-true key avoids Spark's unpartitioned window warning.
    window_keys = keys or [F.col("_slice") >= 0]
    prior_window = (
        Window.partitionBy(*window_keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(column).over(prior_window), F.lit(0))
