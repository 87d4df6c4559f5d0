"""Top-N row selection, globally and per group."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelworks.functions.columns import ColumnOrName, as_column, row_hash
from reelworks.sources.scratch import materialize

# monotonically_increasing_id stores the row's offset in its partition in these low bits, and the partition id above.
_ROW_OFFSET_BITS = 33

# Config key for the largest per-group limit that Spark pushes down before a shuffle.
_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    k: int = 10,
    rank_as: str | None = None,
) -> DataFrame:
    """Return the top ``k`` rows in order. Each partition keeps its local top ``k``, which avoids a full sort."""
    top_rows = df.orderBy(*order_by).limit(k)
    if rank_as is None:
        return top_rows
    return top_rows.withColumn(rank_as, F.row_number().over(Window.orderBy(*order_by)))


def top_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int = 3,
    rank_as: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1. Tied rows get distinct ranks.

    The limit is applied before the shuffle, so a skewed group is never sent to one task in full. Spark does
    this automatically for ``n`` up to 1,000. A larger ``n`` uses salting and is evaluated eagerly.
    To number all rows of a group, use :func:`reelworks.operators.sequences.add_row_numbers`.
    """
    bucket_limit = int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING))
    if 1 < bucket_limit < n:
        return _salted_top_per_group(df, keys, order_by, n, rank_as, bucket_limit)
    return df.withColumn(rank_as, _place(keys, order_by)).where(F.col(rank_as) <= n)


def preview(
    df: DataFrame, n: int = 5, order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return up to ``n`` rows for inspection: the first by ``order_by``, or arbitrary rows if it is empty."""
    return top_k(df, order_by, n) if order_by else df.limit(n)


def preview_and_count(
    df: DataFrame, n: int, order_by: Sequence[str], count_as: str
) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order_by`` order, each with the total row count.

    ``df`` is evaluated once: each task sorts its partition and emits only its row count and first ``n`` rows.
    """
    entry = F.struct(
        F.struct(*order_by).alias("order"),
        F.struct(*map(as_column, df.columns)).alias("row"),
    )
    in_local_top_n = F.monotonically_increasing_id() % 2**_ROW_OFFSET_BITS < n
    candidates = df.sortWithinPartitions(*order_by).select(
        F.when(in_local_top_n, entry).alias("entry")
    )
    top_entries = F.slice(F.sort_array(F.collect_list("entry")), 1, n)
    summary = candidates.agg(
        top_entries.alias("first"), F.count(F.lit(1)).alias("rows")
    )
    return summary.select(F.inline("first"), "rows").select(
        "row.*", F.col("rows").alias(count_as)
    )


def _place(keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))


def _salted_top_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_as: str,
    bucket_limit: int,
) -> DataFrame:
    """Salt each group into random buckets, keep the top ``bucket_limit`` rows per bucket, and rank those rows.

    The bucket count is chosen so that the group's top ``n`` rows fill about half of each bucket's limit, leaving
    about ``2 * n`` rows per group to rank. The limit can only have dropped a top row if a full bucket's last row
    ranks before the ``n``-th. This is extremely unlikely at Spark's default limit, but it is checked and
    triggers a retry with twice as many buckets.
    """
    # Sorting by row hash keeps the salt deterministic across task retries, and salting by position spreads duplicates.
    salted = df.sortWithinPartitions(row_hash(df)).withColumn(
        "_draw", F.xxhash64(F.monotonically_increasing_id())
    )
    num_buckets = math.ceil(2 * n / bucket_limit)
    while True:
        bucket_rank = _place([*keys, F.pmod("_draw", F.lit(num_buckets))], order_by)
        candidates = (
            salted.withColumn("_in_lane", bucket_rank)
            .where(F.col("_in_lane") <= bucket_limit)
            .drop("_draw")
        )
        top_rows = materialize(
            candidates.withColumn(rank_as, _place(keys, [*order_by, "_in_lane"])).where(
                F.col(rank_as) <= n
            )
        )
        if top_rows.where(
            (F.col("_in_lane") == bucket_limit) & (F.col(rank_as) < n)
        ).isEmpty():
            return top_rows.drop("_in_lane")
        num_buckets *= 2
