"""Exact set comparison within candidate groups, in tiles of bounded size.

A candidate group (the ``crowd`` column) contains sets that may be similar. Each group is split into
blocks, and a task compares one pair of blocks (a tile) at a time. Candidate pairs exist only as cells
of that task's matrix: it returns either the matching pairs or one edge per set, which is enough to
preserve connectivity.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.llm.frames import ceil_div, store
from reelworks.llm.words import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from reelworks.operators.joins import join_lookup, semi_join

# A set's weight is its shingle count plus overhead for its matrix row, which caps a block at about 500 sets.
BLOCK_WEIGHT = 1_000_000
_SET_OVERHEAD = 2000

# Shingles that occur in more than this fraction of a tile's sets are counted by matrix multiplication.
_FREQUENT_SHINGLE_FRACTION = 1 / 16
_PRODUCT_CELLS = 4_000_000


def set_weight(shingles: Column) -> Column:
    return F.size(shingles).cast("long") + _SET_OVERHEAD


def find_similar_pairs(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return every pair ``a`` < ``b`` in a candidate group whose Jaccard ``similarity`` meets the threshold.

    ``members`` has columns ``crowd``, ``set_id`` and ``weight``. ``sets`` has ``set_id``, ``size`` and
    ``shingles``, which holds only the shingles shared with at least one other set.
    """

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        ids, intersection, union = _compute_overlaps(tile)
        a, b = np.nonzero(
            _meets_threshold(intersection, union, threshold) & (ids[:, None] < ids)
        )
        return pa.table(
            {"a": ids[a], "b": ids[b], "similarity": intersection[a, b] / union[a, b]}
        )

    assignments = _place(members.withColumn("probes", F.lit(True)))
    return _map_tiles(
        assignments, sets, find_tile_pairs, "a long, b long, similarity double"
    ).distinct()


def find_spanning_edges(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges ``a``, ``b`` that form the same connected components as :func:`find_similar_pairs`.

    The first pass compares each block only with the first block of its group. This takes linear time and
    fully resolves groups of one or two blocks. In larger groups, sets already connected to the most common
    root need not be compared with each other, so the second pass compares only the rest with the whole group.
    """

    def find_root_edges(tile: pa.Table) -> pa.Table:
        ids, intersection, union = _compute_overlaps(tile)
        root_ids = ids[
            _label_components(_meets_threshold(intersection, union, threshold))
        ]
        return pa.table({"crowd": tile["crowd"], "a": root_ids, "b": ids})

    schema = "crowd long, a long, b long"
    assignments = store(_place(members.withColumn("probes", F.lit(True))))
    initial_edges = store(
        _map_tiles(
            assignments.withColumn("probing_blocks", F.lit(1)),
            sets,
            find_root_edges,
            schema,
        ).distinct()
    )
    large_groups = assignments.where(F.col("blocks") > 2).select(*members.columns)
    if large_groups.isEmpty():
        return initial_edges.drop("crowd")
    root_counts = initial_edges.groupBy("crowd", "a").count()
    top_roots = store(
        root_counts.groupBy("crowd").agg(
            F.max_by("a", F.struct("count", "a")).alias("a")
        )
    )
    resolved = semi_join(initial_edges, top_roots, ["crowd", "a"]).selectExpr(
        "crowd", "b AS set_id", "false AS probes"
    )
    flagged_members = join_lookup(
        large_groups, resolved, ["crowd", "set_id"], "left"
    ).fillna(True, ["probes"])
    return initial_edges.union(
        _map_tiles(_place(store(flagged_members)), sets, find_root_edges, schema)
    ).drop("crowd")


def _place(members: DataFrame) -> DataFrame:
    """Assign each member to a ``block``.

    Members with ``probes`` set go in the first ``probing_blocks`` of their group's ``blocks``.
    """
    is_probe = F.col("probes")
    weights = [
        F.sum(F.when(condition, F.col("weight")).otherwise(0))
        for condition in (is_probe, ~is_probe)
    ]
    probe_blocks, passive_blocks = (
        ceil_div(weight, BLOCK_WEIGHT) for weight in weights
    )
    groups = members.groupBy("crowd").agg(
        probe_blocks.alias("probing_blocks"),
        (probe_blocks + passive_blocks).alias("blocks"),
    )
    first_block = F.when(is_probe, 0).otherwise(F.col("probing_blocks"))
    num_blocks = F.when(is_probe, F.col("probing_blocks")).otherwise(
        F.col("blocks") - F.col("probing_blocks")
    )
    joined = join_lookup(members, groups.where(F.col("probing_blocks") > 0), ["crowd"])
    return joined.withColumn(
        "block", first_block + F.pmod(F.xxhash64("set_id", "crowd"), num_blocks)
    )


def _map_tiles(
    assignments: DataFrame,
    sets: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each pair of blocks that includes a probe block, or to a group's only block."""
    block = F.col("block")
    num_partners = F.when(block < F.col("probing_blocks"), F.col("blocks")).otherwise(
        F.col("probing_blocks")
    )
    replicated = (
        join_lookup(assignments, sets.select("set_id", "size", "shingles"), ["set_id"])
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .where((F.col("partner") != block) | (F.col("blocks") == 1))
    )
    tile_key = F.least("block", "partner").alias("low"), F.greatest(
        "block", "partner"
    ).alias("high")

    def sort_and_apply(members: pa.Table) -> pa.Table:
        return func(members.sort_by([("block", "ascending"), ("set_id", "ascending")]))

    tiles = replicated.select(
        "crowd", *tile_key, "block", "set_id", "size", "shingles"
    ).groupBy("crowd", "low", "high")
    return tiles.applyInArrow(sort_and_apply, schema)


def _compute_overlaps(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile's set ids and their pairwise intersection and union sizes."""
    shingles = tile["shingles"].combine_chunks()
    sizes = tile["size"].to_numpy()
    values = shingles.flatten().to_numpy()
    order = np.argsort(values)
    postings = offsets_to_segment_ids(
        lengths_to_offsets(shingles.value_lengths().to_numpy())
    )[order]
    starts = np.unique(values[order], return_index=True)[1]
    intersection = _count_cooccurrences(
        postings, starts, np.diff(starts, append=len(values)), len(sizes)
    )
    np.fill_diagonal(intersection, sizes)
    return (
        tile["set_id"].to_numpy(),
        intersection,
        sizes[:, None] + sizes - intersection,
    )


def _count_cooccurrences(
    postings: np.ndarray, starts: np.ndarray, lengths: np.ndarray, num_sets: int
) -> np.ndarray:
    """For each pair of sets, count the posting lists ``postings[start : start + length]`` that contain both."""
    is_frequent = lengths > max(num_sets * _FREQUENT_SHINGLE_FRACTION, 1)
    counts = np.zeros((num_sets, num_sets), np.int64)
    positions = concat_ranges(starts[~is_frequent], lengths[~is_frequent])
    ends = np.repeat((starts + lengths)[~is_frequent], lengths[~is_frequent])
    for distance in range(1, lengths[~is_frequent].max(initial=0)):
        in_bounds = positions + distance < ends
        positions = positions[in_bounds]
        ends = ends[in_bounds]
        np.add.at(
            counts.ravel(),
            postings[positions] * num_sets + postings[positions + distance],
            1,
        )
    counts += counts.T.copy()
    frequent_lists = np.flatnonzero(is_frequent)
    batch_size = max(_PRODUCT_CELLS // num_sets, 1)
    for batch_start in range(0, len(frequent_lists), batch_size):
        batch = frequent_lists[batch_start : batch_start + batch_size]
        incidence = np.zeros((num_sets, len(batch)), np.float32)
        incidence[
            postings[concat_ranges(starts[batch], lengths[batch])],
            offsets_to_segment_ids(lengths_to_offsets(lengths[batch])),
        ] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts


def _meets_threshold(
    intersection: np.ndarray, union: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return intersection * threshold.denominator >= union * threshold.numerator


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the lowest row index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
