"""Detect short test items in long documents using size-partitioned MinHash containment search.

An item's containment in a document is the fraction of its word shingles that also occur in the document.
Fixed-length MinHash signatures would miss these matches, since Jaccard similarity with a long document is
tiny. Instead, a signature holds all of a set's hash values up to a ceiling, so it grows with the set
(Yang et al., "GB-KMV", 2019). Items are partitioned by size (Zhu et al., "LSH Ensemble", 2016), and each
partition uses the lowest ceiling that meets the configured false negative rate: the larger its items,
the fewer document shingles are looked up. Candidate matches are verified against the full sets.

Items are indexed in blocks of bounded size, each broadcast and probed in one scan; no document is shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.llm.frames import (
    broadcast_if_small,
    document_key,
    store,
    text_or_empty,
    row_struct,
)
from reelworks.llm.words import (
    Sets,
    Words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_normalised_words,
    concat_ranges,
    segment_sums,
    shingle_sets,
    slice_text_batches,
)
from reelworks.operators.joins import anti_join
from reelworks.operators.sequences import running_total

# Match a character from a script written without spaces, or non-ASCII punctuation or whitespace.
_UNSPACED_SCRIPTS = ("Han", "Hiragana", "Katakana", "Khmer", "Lao", "Myanmar", "Thai")
_STANDALONE_CHAR_PATTERN = (
    "(["
    + "".join(rf"\p{{{name}}}" for name in _UNSPACED_SCRIPTS)
    + r"])|[^\PP\x00-\x7f]|[^\PZ ]"
)
_MATCH_SCHEMA = (
    "doc_id long, text_key long, item_id long, shared_shingles long, item_shingles long"
)


@dataclass(frozen=True)
class DecontaminationConfig:
    """Match thresholds and resource limits for the contamination search.

    Matching ignores case and punctuation, and treats each character as a word in scripts without spaces.
    A document is contaminated if at least the ``containment`` fraction of an item's distinct ``width``-word
    shingles occur anywhere in its text. Items shorter than ``width`` words must occur in full.

    Items that occur in full are never missed. The false negative rate is at most ``miss_rate`` at the
    threshold and much lower above it; a rate of 0 makes the search exact. A broadcast block holds
    ``block_shingles`` shingles, of at most 24 bytes each, plus at most one additional item.
    """

    width: int = 5
    containment: float = 0.5
    miss_rate: float = 0.01
    block_shingles: int = 4_000_000

    def __post_init__(self):
        if (
            self.width < 1
            or not 0 < self.containment <= 1
            or not 0 <= self.miss_rate < 1
        ):
            raise ValueError(f"invalid search: {self}")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return matching ``doc_id`` and ``item_id`` pairs with ``shared_shingles``, ``item_shingles`` and ``containment``.

    ``items`` has ``item_id`` and ``text`` columns. Texts that are null or have no words never match. All other
    items are searched for, so filter out trivial ones such as "yes". Ids may be null or duplicated: every
    document row is reported, while identical item rows are deduplicated. Other columns are ignored. If either
    input is empty, so is the result. A very long text needs about 60 bytes of memory per word.
    """
    containment = F.col("shared_shingles") / F.col("item_shingles")
    return (
        _matches(docs, items, config)
        .drop("text_key")
        .withColumn("containment", containment)
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows matched by :func:`find_contamination`, preserving all columns."""
    contaminated_keys = store(
        _matches(docs, items, config).select("doc_id", "text_key").distinct()
    )
    keyed_docs = docs.select(row_struct(docs), *document_key())
    return anti_join(
        keyed_docs, broadcast_if_small(contaminated_keys), contaminated_keys.columns
    ).select("row.*")


def tokenize_for_matching(texts: pa.Array) -> Words:
    """Split texts into normalised words, as described in :class:`DecontaminationConfig`."""
    return split_normalised_words(
        pc.replace_substring_regex(texts, _STANDALONE_CHAR_PATTERN, r" \1 ")
    )


class SizePartition:
    """An index of similar-sized items with one shingle width: their full sets and one sorted array of signatures."""

    def __init__(self, items: pa.Table, config: DecontaminationConfig):
        self.width = items["width"][0].as_py()
        self._item_ids = items["item_id"].combine_chunks()
        self._sizes = items["size"].to_numpy()
        hashes = items["shingles"].combine_chunks().flatten().to_numpy().view(np.uint64)
        self._sets = Sets(hashes, lengths_to_offsets(self._sizes))
        self._needed = (
            np.ceil(config.containment * self._sizes - 1e-9)
            .astype(np.int64)
            .clip(min=1)
        )
        self.ceiling = self._lowest_ceiling(config.miss_rate)
        signatures = self._sets.where(hashes <= self.ceiling)
        order = np.argsort(signatures.values)
        self._values = signatures.values[order]
        self._owners = offsets_to_segment_ids(signatures.offsets)[order]

    def search(self, docs: pa.RecordBatch, sets: Sets) -> pa.RecordBatch:
        """Return the verified matches for ``docs``, given their shingle ``sets`` at this partition's width."""
        signature_indices = np.flatnonzero(sets.values <= self.ceiling)
        hashes = sets.values[signature_indices]
        hits = signature_indices[
            self._values.take(np.searchsorted(self._values, hashes), mode="clip")
            == hashes
        ]
        matches = [np.empty((3, 0), np.int64)]
        doc_indices, hit_offsets = np.unique(
            np.searchsorted(sets.offsets, hits, side="right") - 1, return_index=True
        )
        for doc_idx, doc_hits in zip(
            doc_indices, np.split(hits, hit_offsets)[1:], strict=True
        ):
            candidates = self._colliding(sets.values[doc_hits])
            shared_counts = self._shared(
                candidates,
                sets.values[sets.offsets[doc_idx] : sets.offsets[doc_idx + 1]],
            )
            is_match = shared_counts >= self._needed[candidates]
            matches.append(
                np.stack(
                    [np.full_like(shared_counts, doc_idx), candidates, shared_counts]
                )[:, is_match]
            )
        doc_idx, item_idx, shared_counts = np.concatenate(matches, axis=1)
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "text_key": docs["text_key"].take(doc_idx),
                "item_id": self._item_ids.take(item_idx),
                "shared_shingles": shared_counts,
                "item_shingles": self._sizes[item_idx],
            }
        )

    def _lowest_ceiling(self, miss_rate: float) -> np.uint64:
        """Return the lowest ceiling that meets ``miss_rate``. A match is missed if all shared shingles hash above it."""
        miss_rate_bound = int((1 - miss_rate ** (1 / self._needed.min())) * 2**64)
        full_match_bound = int(self._sets.values[self._sets.offsets[:-1]].max())
        exact_search_bound = int(
            self._sets.values[self._sets.offsets[1:] - self._needed].max()
        )
        return np.uint64(
            min(max(miss_rate_bound, full_match_bound), exact_search_bound)
        )

    def _colliding(self, hashes: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(self._values, hashes)
        return np.unique(
            self._owners[
                concat_ranges(
                    starts, np.searchsorted(self._values, hashes, side="right") - starts
                )
            ]
        )

    def _shared(self, item_indices: np.ndarray, doc_shingles: np.ndarray) -> np.ndarray:
        item_shingles = self._sets.values[
            concat_ranges(self._sets.offsets[item_indices], self._sizes[item_indices])
        ]
        is_shared = (
            doc_shingles.take(np.searchsorted(doc_shingles, item_shingles), mode="clip")
            == item_shingles
        )
        return segment_sums(is_shared, lengths_to_offsets(self._sizes[item_indices]))


def index_items(
    items: DataFrame, config: DecontaminationConfig
) -> Iterator[list[SizePartition]]:
    """Yield the size partitions for each block of items. Sizes within a partition differ by less than a factor of two."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = tokenize_for_matching(batch["text"])
            widths = np.minimum(np.diff(words.offsets), config.width)
            for width in np.unique(widths[widths > 0]):
                sets = shingle_sets(words, width)
                columns = {
                    "width": widths,
                    "size": sets.sizes(),
                    "shingles": sets.to_arrow(),
                }
                yield pa.record_batch({"item_id": batch["item_id"], **columns}).filter(
                    widths == width
                )

    texts = items.select(
        F.col("item_id").cast("long"), F.make_valid_utf8(text_or_empty())
    ).toDF("item_id", "text")
    shingles_df = texts.distinct().mapInArrow(
        compute_shingles, "item_id long, width long, size long, shingles array<long>"
    )
    with_offsets = store(
        running_total(
            store(shingles_df), "size", ["width", "size", "item_id"], name="end"
        )
    )
    total_shingles = with_offsets.agg(F.max("end")).first()[0] or 0
    for block in range(math.ceil(total_shingles / config.block_shingles)):
        block_start = block * config.block_shingles + 1
        table = with_offsets.where(
            F.col("end").between(block_start, block_start + config.block_shingles - 1)
        ).toArrow()
        if table.num_rows:
            # Only full-width items have more than one shingle, so width plus size exponent is a unique partition key.
            partition_keys = (
                table["width"].to_numpy() + np.frexp(table["size"].to_numpy())[1]
            )
            yield [
                SizePartition(table.filter(partition_keys == key), config)
                for key in np.unique(partition_keys)
            ]


def _matches(
    docs: DataFrame, items: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    texts = docs.select(
        *document_key(), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    block_matches = (
        _probe_index(texts, partitions) for partitions in index_items(items, config)
    )
    return reduce(
        DataFrame.union,
        block_matches,
        docs.sparkSession.createDataFrame([], _MATCH_SCHEMA),
    )


def _probe_index(texts: DataFrame, partitions: list[SizePartition]) -> DataFrame:
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = tokenize_for_matching(batch["text"])
            for width, width_partitions in groupby(
                partitions, lambda partition: partition.width
            ):
                sets = shingle_sets(words, width)
                yield from (
                    partition.search(batch, sets) for partition in width_partitions
                )

    # Materialize each block's matches so that executors need only one block's index at a time.
    return store(texts.mapInArrow(probe, _MATCH_SCHEMA))
