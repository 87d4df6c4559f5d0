"""Approximate aggregates based on fixed-size sketches, merged in two stages.

In a standard aggregation, one task merges a group's sketches from all other tasks. That is cheap for
a count, but merging hundreds of thousands of sketches would leave a straggler long after the scan ends.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_RELATIVE_ERROR = 0.01

# Partitions are salted into this many buckets, so even with a million tasks no merge exceeds a thousand sketches.
_SALT_BUCKETS = 1000

# A KLL sketch of size k has a rank error of about 1 / k, so this puts the error bound near ten standard deviations.
_KLL_SIZE_PER_ERROR = 10

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 8 KB.
_HLL_BITS = 14


class TwoStageAggregate(NamedTuple):
    """A two-stage aggregate: ``partial`` aggregates input rows, and ``final`` merges a column of partial results."""

    partial: Column
    final: Callable[[Column], Column]


def aggregate_in_stages(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, TwoStageAggregate]
) -> DataFrame:
    """Aggregate like ``df.groupBy(keys).agg(aggregates)``, salted so that no single task merges a whole group."""
    salt = (F.spark_partition_id() % _SALT_BUCKETS).alias("_lane")
    partials = df.groupBy(*keys, salt).agg(
        *[agg.partial.alias(name) for name, agg in aggregates.items()]
    )
    return partials.groupBy(*keys).agg(
        *[agg.final(F.col(name)).alias(name) for name, agg in aggregates.items()]
    )


def count(value: Column) -> TwoStageAggregate:
    """Count non-null values exactly."""
    return TwoStageAggregate(
        F.count(value), lambda counts: F.coalesce(F.sum(counts), F.lit(0))
    )


def quantile(
    value: Column,
    rank: float | list[float],
    relative_error: float = DEFAULT_RELATIVE_ERROR,
) -> TwoStageAggregate:
    """Select an input value, as a double, within ``relative_error`` of each rank, or null if there are no values."""
    sketch_size = math.ceil(_KLL_SIZE_PER_ERROR / relative_error)

    def merge_and_estimate(partials: Column) -> Column:
        sketch = F.kll_merge_agg_double(partials, sketch_size)
        return F.when(
            F.kll_sketch_get_n_double(sketch) > 0,
            F.kll_sketch_get_quantile_double(sketch, F.lit(rank)),
        )

    return TwoStageAggregate(
        F.kll_sketch_agg_double(value.cast("double"), sketch_size), merge_and_estimate
    )


def distinct(value: Column) -> TwoStageAggregate:
    """Estimate the number of distinct non-null values."""
    return TwoStageAggregate(
        _distinct_sketch(value),
        lambda partials: F.hll_sketch_estimate(F.hll_union_agg(partials)),
    )


def single_stage_distinct(value: Column) -> Column:
    """Compute :func:`distinct` in a single stage, for streaming queries whose micro-batches have few tasks."""
    return F.hll_sketch_estimate(_distinct_sketch(value))


def _distinct_sketch(value: Column) -> Column:
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), _HLL_BITS)
