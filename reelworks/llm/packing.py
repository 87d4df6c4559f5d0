"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

A document of 4,200 tokens becomes sequences of 2,048, 2,048, 64, 32 and 8. Sequences are bucketed by
length, and each training batch is drawn from one bucket. This avoids padding and truncation, and no
sequence crosses a document boundary. Documents are split independently, so no shuffle is needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.llm.frames import store, text_or_empty
from reelworks.llm.tokenizing import broadcast_tokenizer
from reelworks.llm.words import to_binary_array, lengths_to_offsets, slice_text_batches

_SEQUENCE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_length: int = 2048,
    path: str | None = None,
) -> DataFrame:
    """Split documents into sequences, write them to a new ``path`` partitioned by ``length``, and return them.

    Each text is encoded with the given tokenizer and ``eos_id`` is appended. Each sequence has a unique
    ``sequence_id``, its token ``ids`` as little-endian unsigned 32-bit integers, and its provenance:
    ``doc_id``, the ``start`` offset within that document, and the document's length in ``doc_tokens``.

    Null or empty text yields one sequence containing ``eos_id``, and invalid UTF-8 is replaced with
    U+FFFD. Rows with null or duplicate ids are still packed. Other columns are ignored. A very long
    text is tokenized in full within a single task. Empty input yields no sequences.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = get_tokenizer()
        for batch in slice_text_batches(batches):
            token_ids, offsets = tokenizer.encode(batch["text"])
            yield _split_into_sequences(
                batch["doc_id"],
                np.insert(token_ids, offsets[1:], eos_id),
                np.diff(offsets) + 1,
                max_length,
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty())
    ).toDF("doc_id", "text")
    sequences = texts.mapInArrow(tokenize_and_split, _SEQUENCE_SCHEMA).withColumn(
        "sequence_id", F.monotonically_increasing_id()
    )
    return store(sequences, path, partition_by=["length"])


def _split_into_sequences(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    """Split each document into ``max_length`` sequences, plus one sequence per set bit of the remaining length."""
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    sequence_counts = doc_lengths[:, None] // bucket_lengths
    sequence_counts[:, 1:] %= 2
    lengths = np.repeat(
        np.tile(bucket_lengths, len(doc_lengths)), sequence_counts.ravel()
    )
    doc_indices = np.repeat(np.arange(len(doc_lengths)), sequence_counts.sum(axis=1))
    offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": offsets[:-1] - lengths_to_offsets(doc_lengths)[doc_indices],
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": to_binary_array(token_ids, offsets),
        }
    )
