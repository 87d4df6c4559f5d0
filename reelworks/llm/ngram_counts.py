"""Exact corpus-wide n-gram counts at every token, without exploding or joining on individual tokens.

The corpus is stored as blocks of a few megabytes of text. Each block contributes its local counts and
requests the totals of its distinct n-grams; see :mod:`reelworks.llm.count_routing`. An n-gram costs one
entry per block regardless of its frequency, and no n-gram table has to fit on a single machine. N-grams
are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.llm.count_routing import Route, decode_totals, aggregate_counts
from reelworks.llm.frames import store
from reelworks.llm.words import (
    split_lowercase_words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    mix_hashes,
    slice_text_batches,
)

# Maximum expected entries per shard. Each entry needs about 50 bytes of memory.
SHARD_ENTRIES = 1_500_000

# monotonically_increasing_id() stores the partition id above this many low bits.
_POSITION_BITS = 33

# Words never contain whitespace, so neither sentinel token can be a word.
_START, _END = (
    np.uint64(xxhash.xxh3_64_intdigest(sentinel)) for sentinel in (b"\t", b"\n")
)

DOCUMENTS_SCHEMA = "doc_ids array<long>, trains array<boolean>, lengths array<long>"
_BLOCK_SCHEMA = f"{DOCUMENTS_SCHEMA}, vocabulary binary, codes binary"


class Documents:
    """The layout of documents in a flat token sequence, where each document's words are followed by an end token."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.columns = {name: row[name] for name in ("doc_ids", "trains", "lengths")}
        self.doc_ids = row["doc_ids"][0].values
        self.trains = row["trains"][0].values.to_numpy(zero_copy_only=False)
        self.offsets = lengths_to_offsets(row["lengths"][0].values.to_numpy())
        self.owners = offsets_to_segment_ids(self.offsets)

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted


class Block(Documents):
    """A batch of documents with their dictionary-encoded tokens."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        super().__init__(row)
        self._vocabulary = np.frombuffer(row["vocabulary"][0].as_buffer(), np.uint64)
        self._codes = np.frombuffer(row["codes"][0].as_buffer(), np.int32)

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the n-gram ending at each token."""
        if order == 1:
            return self._vocabulary, self._codes
        hashes = tokens = self._vocabulary[self._codes]
        for _ in range(order - 1):
            hashes = mix_hashes(self.previous(hashes, _START)) + tokens
        return np.unique(hashes, return_inverse=True)


class CorpusSize(NamedTuple):
    """The number of documents, tokens and distinct tokens in the training data."""

    documents: int
    tokens: int
    vocabulary: int


class NgramCounts:
    """Counts of all n-grams up to ``order`` in the rows where ``trains`` is true."""

    def __init__(self, docs: DataFrame, trains: Column, order: int):
        texts = docs.select(
            F.col("doc_id").cast("long"), F.coalesce(trains, F.lit(False)), "text"
        )
        blocks = texts.toDF("doc_id", "trains", "text").mapInArrow(
            _make_blocks, _BLOCK_SCHEMA
        )
        self._blocks, self._block_count = _assign_sender_ids(blocks)
        self._order = order
        doc_lengths = self._blocks.select(F.inline(F.arrays_zip("trains", "lengths")))
        aggregates = (
            F.sum("lengths"),
            F.count_if("trains"),
            F.sum(F.when(F.col("trains"), F.col("lengths"))),
        )
        n_tokens, n_train_docs, n_train_tokens = (
            value or 0 for value in doc_lengths.agg(*aggregates).first()
        )
        route = Route.to(math.ceil(n_tokens / SHARD_ENTRIES))
        totals = {
            n: aggregate_counts(
                self._blocks, partial(_count_block_ngrams, order=n), route
            )
            for n in range(1, order + 1)
        }
        self._answers = reduce(
            DataFrame.union,
            [totals[n].answers.withColumn("order", F.lit(n)) for n in totals],
        )
        self.size = CorpusSize(n_train_docs, n_train_tokens, totals[1].counted_keys)

    def map_blocks(
        self,
        block_fn: Callable[[Block, list[np.ndarray], list[np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``block_fn`` with each block and, per order, the index and count of the n-gram ending at each token."""
        orders = range(1, self._order + 1)

        def process_block(row: pa.Table, responses: pa.Table) -> pa.Table:
            block = Block(row)
            ngram_ids = [block.grams(order)[1] for order in orders]
            totals = [
                decode_totals(responses.filter(pc.equal(responses["order"], order)))
                for order in orders
            ]
            return block_fn(
                block,
                ngram_ids,
                [counts[ids] for counts, ids in zip(totals, ngram_ids, strict=True)],
            )

        blocks, responses = (
            df.repartitionById(self._block_count, "sender")
            for df in (self._blocks, self._answers)
        )
        return (
            blocks.groupBy("sender")
            .cogroup(responses.groupBy("sender"))
            .applyInArrow(process_block, schema)
        )


def _assign_sender_ids(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Materialise the blocks, assign ``sender`` ids round-robin across partitions, and return them with their count.

    The ids are nearly contiguous, so they distribute the blocks evenly. Hash partitioning so few rows would cause skew.
    """
    partition_id = F.spark_partition_id()
    row_index = F.monotonically_increasing_id() - F.shiftleft(
        partition_id.cast("long"), _POSITION_BITS
    )
    stored = store(blocks.withColumns({"task": partition_id, "place": row_index}))
    max_partition_id, count = stored.agg(F.max("task"), F.count("*")).first()
    sender_id = (F.col("place") * ((max_partition_id or 0) + 1) + F.col("task")).cast(
        "int"
    )
    return stored.withColumn("sender", sender_id).drop("task", "place"), max(count, 1)


def _make_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = split_lowercase_words(batch["text"])
        vocabulary, ranks = np.unique(
            np.append(words.hashes(), _END), return_inverse=True
        )
        codes = np.insert(ranks[words.codes], words.offsets[1:], ranks[-1]).astype(
            np.int32
        )
        lists = {
            "doc_ids": batch["doc_id"],
            "trains": batch["trains"],
            "lengths": np.diff(words.offsets) + 1,
        }
        columns = {
            name: pa.ListArray.from_arrays([0, batch.num_rows], values)
            for name, values in lists.items()
        }
        yield pa.record_batch(
            {
                **columns,
                "vocabulary": [vocabulary.tobytes()],
                "codes": [codes.tobytes()],
            }
        )


def _count_block_ngrams(
    row: pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct n-gram hashes and their counts in its training documents."""
    block = Block(row)
    keys, ngram_ids = block.grams(order)
    return keys, np.bincount(ngram_ids[block.trains[block.owners]], minlength=len(keys))
