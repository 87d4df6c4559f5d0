"""Set similarity candidate generation using a size-aware heavy-light join (after Deng, Tao and Li, SIGMOD 2018).

Prefix filtering sorts all shingles by ascending frequency. If up to m of a set's shingles may be missing
from a similar set, the two must share one of its first m + 1 shingles, and two of its first m + 2.

* A small set enumerates the two-element subsets of that prefix. Subsets match much less often than
  single shingles, but their number grows quadratically with set size.
* A large set instead scans the posting lists of its prefix, which contain both large and small sets.

The size boundary between the two is chosen to minimize the estimated cost. It never affects the result.
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.llm.frames import ceil_div, store
from reelworks.llm.set_blocks import set_weight
from reelworks.operators.joins import join_lookup

# Shuffling one row costs about as much as scanning this many posting list entries within a task.
_ENTRIES_PER_ROW = 500
# Sizes are bucketed on a log scale, eight classes per doubling, so the cost table has at most 256 rows.
_CLASSES_PER_DOUBLING = 8


def max_missing_shingles(size: Column, threshold: Fraction) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a similar set."""
    return size - ceil_div(size * threshold.numerator, threshold.denominator)


def rank_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sets that could have a match, keeping only their shared ``shingles``, sorted rarest first.

    ``spare`` is the number of additional shingles that may be missing from a match, and ``scan`` is
    the total length of the posting lists that the set would have to scan.
    """
    postings = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    frequencies = store(postings.groupBy("shingle").count().where(F.col("count") > 1))
    ranked = (
        join_lookup(postings, frequencies, ["shingle"])
        .groupBy("set_id", "size")
        .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("ranked"))
        .withColumn(
            "spare",
            max_missing_shingles(F.col("size"), threshold)
            - F.col("size")
            + F.size("ranked"),
        )
        .where(F.col("spare") >= 0)
    )
    scan_length = F.aggregate(
        _prefix(F.col("ranked.count"), 1),
        F.lit(0).cast("long"),
        lambda acc, length: acc + length,
    )
    shingles = F.col("ranked.shingle").alias("shingles")
    return store(
        ranked.select("set_id", "size", "spare", shingles, scan_length.alias("scan"))
    )


def choose_size_boundary(ranked: DataFrame) -> int:
    """Return the size limit for small sets that minimizes the estimated cost, or 0 to treat all sets as large."""
    slack = F.col("spare").cast("double")
    costs = (
        ranked.groupBy(F.floor(F.log2("size") * _CLASSES_PER_DOUBLING))
        .agg(
            F.max("size"),
            F.sum((slack + 2) * (slack + 1) / 2),
            F.sum(slack + 1 + F.col("scan") / _ENTRIES_PER_ROW),
        )
        .collect()
    )
    _, sizes, enumeration_costs, scan_costs = np.array(
        [(-1, 0, 0, 0), *sorted(costs)]
    ).T
    return int(sizes[np.cumsum(enumeration_costs - scan_costs).argmin()])


def build_candidate_groups(
    ranked: DataFrame, threshold: Fraction, boundary: int
) -> DataFrame:
    """Return rows of ``crowd`` (the group id), ``set_id`` and ``weight`` such that any two similar sets share a group.

    Sets that share a subset or posting list are grouped together. Near-duplicates co-occur in many lists,
    so lists with the same minimum member hash are merged. Such sets are then compared once or twice
    instead of once per list.
    """
    size, shingles = F.col("size"), F.col("shingles")
    is_small = size <= boundary
    can_match_large = size * threshold.denominator > boundary * threshold.numerator
    subsets = ranked.where(is_small).withColumns(
        {"keys": _subsets(shingles), "seeks": F.lit(True)}
    )
    prefixes = ranked.where(can_match_large).withColumns(
        {"keys": _prefix(shingles, 1), "seeks": ~is_small}
    )
    postings = subsets.unionByName(prefixes).select(
        F.explode("keys").alias("key"),
        "set_id",
        "seeks",
        set_weight(shingles).alias("weight"),
    )
    key_groups = (
        postings.groupBy("key")
        .agg(
            F.min(F.xxhash64("set_id")).alias("crowd"),
            F.count("key").alias("sets"),
            F.max("seeks").alias("sought"),
        )
        .where((F.col("sets") > 1) & F.col("sought"))
    )
    return store(
        join_lookup(postings, key_groups, ["key"])
        .select("crowd", "set_id", "weight")
        .distinct()
    )


def _prefix(values: Column, overlap: int) -> Column:
    return F.slice(values, 1, (F.col("spare") + overlap).cast("int"))


def _subsets(shingles: Column) -> Column:
    def hash_pairs(shingle: Column, index: Column) -> Column:
        return F.transform(
            F.slice(shingles, 1, index),
            lambda preceding: F.xxhash64(preceding, shingle),
        )

    return F.flatten(F.transform(_prefix(shingles, 2), hash_pairs))
