"""Exact Jaccard similarity join on word shingles, and near-duplicate removal based on it.

1. Documents with identical shingle sets form an equivalence class, which enters the join once.
2. Most classes have too many unique shingles to match any other. A prefilter prunes nearly all of
   these by counting the shingles in a fraction of the hash range, so only that fraction of the
   corpus's shingles is shuffled. Classes that it cannot rule out remain candidates.
3. The size-aware join in :mod:`set_join` builds candidate groups from the remaining sets, which
   :mod:`set_blocks` compares exactly.

Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle width yields
one shingle. A text that is null or has no words yields no shingles and matches nothing.
Shingles are identified by 64-bit hashes; barring collisions, there are no false negatives or positives.
Empty input yields empty output. A very long text needs about 60 bytes of memory per word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.llm import set_blocks, set_join
from reelworks.llm.frames import broadcast_if_small, document_key, store
from reelworks.llm.keeping import filter_by_document_key
from reelworks.llm.words import split_lowercase_words, shingle_sets, slice_text_batches
from reelworks.operators.dedupe import dedupe
from reelworks.operators.graphs import connected_components
from reelworks.operators.joins import join_lookup, anti_join
from reelworks.sources.scratch import new_scratch_path, scratch_scope

_KEY_COLUMNS = ["doc_id", "text_key"]
_SHINGLE_SET_SCHEMA = "size long, digest binary, shingles array<long>"
# The fraction of the hash range to prefilter on, as a multiple of the fraction of shingles a match may be missing.
_PREFILTER_MARGIN = 1.75
# The edges form star graphs centred on their lowest sets, so a few merge-by-id steps contract them quickly.
_STEPS_BY_ID = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Sets of up to ``boundary`` shingles are treated as small. By default, the boundary is chosen by estimated cost.
    """

    width: int = 5
    threshold: float = 0.8
    boundary: int | None = None

    def __post_init__(self):
        # A threshold above 0.5 ensures that distinct matching sets share the two shingles needed to form a subset.
        if self.width < 1 or not 0.5 < self.threshold <= 1:
            raise ValueError(
                f"the width must be positive and the threshold above 0.5 and at most 1: {self}"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


class JaccardJoinResult(NamedTuple):
    """``members``: each row's ``doc_id``, ``n_shingles`` and ``class_id``. ``links``: ``a``, ``b``, ``similarity``."""

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> JaccardJoinResult:
    """Return each row's class and all similar pairs of classes, identifying a class by its smallest ``doc_id``.

    Exact duplicates are not expanded, but n distinct near duplicates yield up to n * (n - 1) / 2 pairs.
    If only the groups are needed, :func:`find_near_duplicate_groups` avoids enumerating the pairs.
    """
    members_path, links_path = (
        new_scratch_path(docs.sparkSession, name) for name in JaccardJoinResult._fields
    )
    with scratch_scope(docs.sparkSession):
        rows, classes, candidate_groups, sets = _prepare_candidates(docs, config)
        links = set_blocks.find_similar_pairs(candidate_groups, sets, config.fraction)
        for side in ("a", "b"):
            class_ids = classes.select(
                F.col("set_id").alias(side), F.col("first.doc_id").alias(f"{side}_id")
            )
            links = join_lookup(links, class_ids, [side])
        links = links.select(
            F.least("a_id", "b_id").alias("a"),
            F.greatest("a_id", "b_id").alias("b"),
            "similarity",
        )
        members = _label_rows(rows, classes).select(
            "doc_id", "n_shingles", F.col("first.doc_id").alias("class_id")
        )
        return JaccardJoinResult(store(members, members_path), store(links, links_path))


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Unmatched rows get their own id, and rows that share an id are still matched on their own texts. A row with a
    null id matches normally but never represents a group that has a non-null id. Other columns are ignored.
    """
    return _assign_groups(docs, config).select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group, with all its columns. On a tie, only one row is kept."""
    return filter_by_document_key(
        docs, _assign_groups(docs, config), F.col("first") == _dedup_sort_key()
    )


def _assign_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key, ``n_shingles`` and ``first``, the key of its group's representative."""
    path = new_scratch_path(docs.sparkSession, "groups")
    with scratch_scope(docs.sparkSession):
        rows, classes, candidate_groups, sets = _prepare_candidates(docs, config)
        edges = set_blocks.find_spanning_edges(candidate_groups, sets, config.fraction)
        components = connected_components(
            edges, steps_by_id=_STEPS_BY_ID
        ).withColumnRenamed("node", "set_id")
        matched = store(join_lookup(classes, components, ["set_id"]))
        representatives = matched.groupBy("component").agg(
            F.min("first").alias("first")
        )
        merged = join_lookup(
            matched.drop("first"), representatives, ["component"]
        ).select("digest", "first")
        labels = store(
            anti_join(classes, matched, ["set_id"])
            .select("digest", "first")
            .union(merged)
        )
        return store(_label_rows(rows, labels), path)


def _prepare_candidates(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return the row digests, equivalence classes, candidate groups and candidate shingle sets."""
    threshold = config.fraction
    texts = docs.select(*document_key(), F.col("text").alias("text"))
    sampled_sets = _shingle(
        texts, config.width, min(_PREFILTER_MARGIN * (1 - config.threshold), 1)
    )
    rows = store(sampled_sets.withColumn("set_id", F.monotonically_increasing_id()))
    classes = store(
        dedupe(
            rows.where("size > 0").withColumn("first", _dedup_sort_key()),
            ["digest"],
            ["first", "set_id"],
        )
    )

    candidates = broadcast_if_small(
        store(_filter_candidate_classes(classes, threshold))
    )
    candidate_texts = dedupe(
        join_lookup(texts, candidates, _KEY_COLUMNS), ["set_id"], ["doc_id"]
    )
    full_sets = _shingle(candidate_texts.select("set_id", "text"), config.width, 1)
    sets = set_join.rank_shingles(store(full_sets.drop("digest")), threshold)
    boundary = (
        set_join.choose_size_boundary(sets)
        if config.boundary is None
        else config.boundary
    )
    return (
        rows,
        classes.select("set_id", "digest", "first"),
        set_join.build_candidate_groups(sets, threshold, boundary),
        sets,
    )


def _filter_candidate_classes(classes: DataFrame, threshold: Fraction) -> DataFrame:
    """Filter out classes known to have too many unique shingles to reach ``threshold`` with any other."""
    shingle_counts = (
        classes.select("set_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.count("*").alias("sets"))
    )
    unique_counts = shingle_counts.where(F.col("sets") == 1).groupBy("set_id").count()
    is_candidate = F.coalesce("count", F.lit(0)) <= set_join.max_missing_shingles(
        F.col("size"), threshold
    )
    return (
        join_lookup(classes.drop("shingles"), unique_counts, ["set_id"], "left")
        .where(is_candidate)
        .select("set_id", *_KEY_COLUMNS)
    )


def _shingle(texts: DataFrame, width: int, fraction: float) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size``, ``digest``, and ``shingles`` in a ``fraction`` of the hash range."""
    keys = texts.drop("text").columns
    max_hash = np.uint64(min(int(fraction * 2**64), 2**64 - 1))

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = shingle_sets(split_lowercase_words(batch["text"]), width)
            digests = [xxhash.xxh3_128_digest(values) for values in sets.each()]
            columns = {
                "size": sets.sizes(),
                "digest": digests,
                "shingles": sets.where(sets.values <= max_hash).to_arrow(),
            }
            yield pa.record_batch({**{name: batch[name] for name in keys}, **columns})

    return texts.mapInArrow(
        shingle_batches,
        ", ".join([*(f"{name} long" for name in keys), _SHINGLE_SET_SCHEMA]),
    )


def _label_rows(rows: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = join_lookup(
        rows.select(*_KEY_COLUMNS, "size", "digest"),
        labels.select("digest", "first"),
        ["digest"],
        "left",
    )
    return labelled.select(
        *_KEY_COLUMNS,
        F.col("size").alias("n_shingles"),
        F.coalesce("first", _dedup_sort_key()).alias("first"),
    )


def _dedup_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("has_no_id"), *_KEY_COLUMNS)
