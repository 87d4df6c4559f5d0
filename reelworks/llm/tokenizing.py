"""Batch tokenization that produces exactly the same token ids as the ``tokenizers`` library."""

import json
import os
from array import array
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelworks.llm.words import (
    WordCache,
    as_list,
    to_bytes_and_offsets,
    to_binary_array,
    lengths_to_offsets,
)

ID_TYPE = np.dtype("<u4")

_CHUNKS_PER_CALL = 50


class BatchTokenizer:
    """Encodes texts using a JSON tokenizer definition, without adding special tokens.

    A byte-level tokenizer never merges the end of a word with the following whitespace, period or comma.
    Texts are therefore split at those boundaries, and each distinct chunk is encoded only once. Other
    tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._cuts_words = _preserves_word_boundaries(json.loads(definition))
        self._cache = WordCache(self._encode_chunks)
        # A byte-level vocabulary represents each byte as one character; added tokens are plain text.
        self._token_bytes = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        for token, token_id in self._tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(token)
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Texts must be non-null, valid UTF-8."""
        if not self._cuts_words:
            ids = [
                row.ids
                for row in self._tokenizer.encode_batch_fast(
                    as_list(texts), add_special_tokens=False
                )
            ]
            return np.fromiter(chain(*ids), ID_TYPE), lengths_to_offsets(
                [len(row_ids) for row_ids in ids]
            )
        data, text_offsets = to_bytes_and_offsets(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        encoded = pa.array(self._cache.results(chunks.dictionary), pa.large_binary())
        ids, chunk_offsets = to_bytes_and_offsets(encoded.take(chunks.indices))
        return (
            ids.view(ID_TYPE),
            chunk_offsets[np.searchsorted(boundaries, text_offsets)]
            // ID_TYPE.itemsize,
        )

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """Encode chunks in batches, then use the tokens' byte lengths to split the ids by chunk."""
        ids = array("I")
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            words = list(map(bytes.decode, chunks[start : start + _CHUNKS_PER_CALL]))
            [encoding] = self._tokenizer.encode_batch_fast(
                [words], is_pretokenized=True, add_special_tokens=False
            )
            ids.fromlist(encoding.ids)
        ids = np.array(ids, ID_TYPE)
        chunk_starts = lengths_to_offsets(
            np.fromiter(map(len, chunks), np.int64, len(chunks))
        )
        return as_list(
            to_binary_array(
                ids,
                np.searchsorted(
                    lengths_to_offsets(self._token_bytes[ids]), chunk_starts
                ),
            )
        )


def broadcast_tokenizer(spark: SparkSession, path: str) -> Callable[[], BatchTokenizer]:
    """Broadcast a tokenizer file and return a function that tasks call to get their worker's tokenizer.

    A Python worker reuses broadcast values across tasks, so it builds the tokenizer once and its
    chunk cache stays warm. A new worker builds its own instance, which produces the same ids.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_worker_tokenizer() -> BatchTokenizer:
        worker_state = broadcast.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = BatchTokenizer(worker_state["definition"])
        return worker_state["tokenizer"]

    return get_worker_tokenizer


def _preserves_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and definition["normalizer"] is None
        and not any(
            token["rstrip"] or set(token["content"]) & set(" \n.,")
            for token in definition["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets that no token spans. Missing a boundary only affects performance.

    A boundary is a space or line feed after a known non-whitespace character (visible ASCII,
    or U+00C0 to U+07FF), or a period or comma after a letter from a to z.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & is_space[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    return is_boundary
