"""Stored tables clustered by an integer key, for point lookups without a full scan.

Files are sorted by the key, which lets Parquet skip row groups and pages using min/max statistics.
Tables with a 32-bit key are also partitioned by ``id_range`` into at most 1,024 partitions, which
Spark prunes before opening any files.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from reelworks.operators.joins import semi_join
from reelworks.sources.stored import StoredTable

RANGE_BITS = 22

_ID_RANGE = "id_range"
_ROWS_PER_PAGE = 2000
# Per-lookup limits on key ranges collected to the driver and on intervals pushed down to Parquet.
_MAX_KEY_RANGES = 10_000
_MAX_INTERVALS = 64


class SortedTable(StoredTable):
    """A keyed table whose first key is a non-null integer. Also readable as a plain :class:`StoredTable`."""

    def look_up(self, lookup_df: DataFrame) -> DataFrame:
        """Return rows whose keys appear in ``lookup_df``, which is read several times and should be materialized.

        A small or clustered key set reads only a few pages. A large, scattered one requires a full scan.
        """
        current = self._current()
        if not current.folders:
            return self.read().limit(0)
        key = current.keys[0]
        key_ranges = _compute_key_ranges(lookup_df, key)
        range_predicate = _in_intervals(
            F.col(key), _merge_key_ranges(key_ranges, _MAX_INTERVALS)
        )

        def prune_scan(scan_df: DataFrame) -> DataFrame:
            if _ID_RANGE in scan_df.columns:
                scan_df = scan_df.where(
                    F.col(_ID_RANGE).isin(
                        {min_key >> RANGE_BITS for min_key, _ in key_ranges}
                    )
                )
            return scan_df.where(range_predicate)

        return semi_join(
            self._combine(current, current.folders, prune_scan), lookup_df, current.keys
        )

    def _writer(self, df: DataFrame, keys: Sequence[str]) -> DataFrameWriter:
        if dict(df.dtypes)[keys[0]] == "int":
            with_range_df = df.withColumn(_ID_RANGE, F.shiftright(keys[0], RANGE_BITS))
            writer = with_range_df.orderBy(_ID_RANGE, *keys).write.partitionBy(
                _ID_RANGE
            )
        else:
            writer = df.orderBy(*keys).write
        return writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)


def _compute_key_ranges(lookup_df: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return the sorted (min, max) keys per bucket, widening buckets until at most ``_MAX_KEY_RANGES`` remain.

    For a 32-bit key, a bucket is never wider than one ``id_range`` partition.
    """
    keys_df = lookup_df.select(key).dropna()
    for shift_bits in (0, *range(RANGE_BITS % 8, 64, 8)):
        buckets = (
            keys_df.groupBy(F.shiftright(key, shift_bits))
            .agg(F.min(key), F.max(key))
            .take(_MAX_KEY_RANGES + 1)
        )
        if len(buckets) <= _MAX_KEY_RANGES:
            break
    return sorted(tuple(bucket[1:]) for bucket in buckets)


def _merge_key_ranges(
    key_ranges: list[tuple[int, int]], max_intervals: int
) -> list[tuple[int, int]]:
    """Merge sorted key ranges into at most ``max_intervals`` intervals, splitting at the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(key_ranges)), key=lambda i: key_ranges[i - 1][1] - key_ranges[i][0]
    )
    split_indices = sorted(indices_by_gap[: max_intervals - 1])
    return [
        (key_ranges[start][0], key_ranges[end - 1][1])
        for start, end in pairwise([0, *split_indices, len(key_ranges)])
        if key_ranges
    ]


def _in_intervals(key: Column, intervals: list[tuple[int, int]]) -> Column:
    if len(intervals) < 2:
        return key.between(*intervals[0]) if intervals else F.lit(False)
    mid = len(intervals) // 2
    return _in_intervals(key, intervals[:mid]) | _in_intervals(key, intervals[mid:])
