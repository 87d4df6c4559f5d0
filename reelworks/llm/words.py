"""Vectorised tokenisation and shingling of text batches within a task.

Words are dictionary-encoded, so per-word operations run only once for each distinct word in the
batch.
"""

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate amount of text a task processes at a time, which bounds its memory use.
SLICE_BYTES = 4 * 1024**2

_ROW_BYTES = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_list(self.distinct)),
            np.uint64,
            len(self.distinct),
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one number per distinct word, over the words of each text."""
        return segment_sums(values[self.codes], self.offsets)


class Sets(NamedTuple):
    """Sets of distinct 64-bit hashes, each sorted ascending. Set ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def each(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def where(self, mask: np.ndarray) -> "Sets":
        return Sets(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )


class WordCache:
    """Cache of per-word results. It is cleared when full, since frequent words are quickly cached again."""

    def __init__(
        self,
        compute: Callable[[list[bytes]], Iterable],
        capacity: int = 600_000,
        longest: int = 64,
    ):
        self._compute = compute
        self._capacity = capacity
        self._longest = longest
        self._known: dict = {}

    def results(self, words: pa.BinaryArray) -> list:
        """Return the result for each of the distinct ``words``, computing any cache misses."""
        if len(self._known) > self._capacity:
            self._known.clear()
        words = as_list(words)
        results = list(map(self._known.get, words))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        for index, result in zip(
            miss_indices,
            self._compute([words[index] for index in miss_indices]),
            strict=True,
        ):
            results[index] = result
            if len(words[index]) <= self._longest:
                self._known[words[index]] = result
        return results


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of up to ``SLICE_BYTES`` of ``text``, plus at most one row."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(lengths)[:-1] // SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*starts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace. A null text has no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten().cast(pa.binary())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return Words(encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets)


def split_lowercase_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters, then apply :func:`split_words`."""
    return split_words(pc.ascii_lower(texts))


def split_normalised_words(texts: pa.Array) -> Words:
    """Normalise case and split on ASCII whitespace and punctuation. The texts must be valid UTF-8."""
    data, offsets = to_bytes_and_offsets(
        pc.replace_substring(pc.utf8_lower(texts.fill_null("")), "ß", "ss")
    )
    normalised = np.frombuffer(
        data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    return split_words(to_binary_array(normalised, offsets).view(pa.string()))


def shingle_sets(words: Words, width: int) -> Sets:
    """Hash each text's distinct ``width``-word shingles. A shorter text has one shingle, or none if it has no words."""
    lengths = np.diff(words.offsets)
    hashes = words.hashes()[words.codes]
    remaining = np.repeat(words.offsets[1:], lengths) - np.arange(len(hashes))
    shingles = hashes
    for step in range(1, width):
        shingles = mix_hashes(shingles) + np.where(
            remaining > step, np.roll(hashes, -step), np.uint64(0)
        )
    is_shingle_start = remaining >= width
    is_shingle_start[words.offsets[:-1][lengths > 0]] = True
    sets = Sets(mix_hashes(shingles), words.offsets).where(is_shingle_start)
    for values in sets.each():
        values.sort()
    return sets.where(adjacent_xor(sets) != 0)


def adjacent_xor(sets: Sets) -> np.ndarray:
    """XOR each value with its predecessor. The result has all bits set for the first value of each set."""
    bits = sets.values ^ np.roll(sets.values, 1)
    bits[sets.offsets[:-1][sets.sizes() > 0]] = np.iinfo(np.uint64).max
    return bits


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to 64-bit hashes. Mixing between additions makes a combined hash order-dependent."""
    return (hashes ^ (hashes >> np.uint64(29))) * _HASH_MULTIPLIER


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to their start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or zero for an empty segment."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def to_bytes_and_offsets(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array without nulls."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array with one element per segment of ``values``, without copying the data."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def as_list(array: pa.Array) -> list:
    """Convert an array to a list. Several times faster than ``to_pylist`` for short byte strings."""
    return array.to_numpy(zero_copy_only=False).tolist()
