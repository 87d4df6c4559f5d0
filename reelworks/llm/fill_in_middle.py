"""Fill-in-the-middle (FIM): move each text's middle span to the end to train infilling (Bavarian et al., 2022).

The text's bytes are scanned for the two split points, and a sentinel is inserted before each of the three spans.
A single in-place rotation of two adjacent blocks, implemented as three reversals, then produces either format::

    <P>prefix [<M>middle] [<S>suffix]   becomes   <P>prefix<S>suffix<M>middle   (psm)
    [<P>prefix<M>middle] [<S>suffix]    becomes   <S>suffix<P>prefix<M>middle   (spm)

Inverting the rotation and removing the sentinels restores the text byte for byte.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.functions.columns import with_pushdown_barrier
from reelworks.llm.frames import text_or_empty, row_struct
from reelworks.llm.words import to_binary_array

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Scans and reversals process this many bytes at a time to avoid copying the whole text.
_CHUNK_BYTES = 64 * 1024
_OUTPUT_COLUMNS = ("text", "form", "characters", "prefix_chars", "middle_chars")


@dataclass(frozen=True)
class FimConfig:
    """FIM settings: ``percent`` of texts are transformed, and ``spm_percent`` of those use the suffix-first format.

    The prefix, middle and suffix ``sentinels`` must not overlap, or one could falsely match at a span boundary.
    """

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self):
        nested = any(inner in outer for inner, outer in permutations(self.sentinels, 2))
        pairs = product(self.sentinels, repeat=2)
        if nested or any(
            right.startswith(left[start:])
            for left, right in pairs
            for start in range(1, len(left))
        ):
            raise ValueError(f"the sentinels overlap: {self.sentinels}")

    @property
    def marks(self) -> list[bytes]:
        return [sentinel.encode() for sentinel in self.sentinels]


def apply_fim(docs: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Apply FIM to ``text``, adding its format as ``form`` and its original length as ``characters``.

    ``prefix_chars`` and ``middle_chars`` are the span lengths in code points, or null for plain texts.
    Output columns overwrite existing columns of the same name; all others are preserved. The format and
    split points derive from the SHA-256 of ``<seed>:<doc_id>``, so duplicate rows and task retries give
    the same result. Null ids and texts are treated as empty strings. Texts that are empty or contain a
    sentinel stay plain, and invalid UTF-8 is first replaced with U+FFFD. No shuffle is required. A very
    long text needs a few times its size in memory, and empty input produces empty output.
    """
    sentinels = config.marks

    @F.arrow_udf("string")
    def fim_udf(
        texts: pa.Array, forms: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        return _transform_texts(
            texts,
            lambda buffer, *args: rearrange(buffer, sentinels, *args),
            forms,
            starts,
            ends,
        )

    digest = F.sha2(
        F.concat_ws("", F.lit(f"{config.seed}:"), F.col("doc_id").cast("string")), 256
    )
    inputs = with_pushdown_barrier(
        F.make_valid_utf8(text_or_empty()).alias("text"), digest.alias("digest")
    )
    prepared_df = docs.select(row_struct(docs, _OUTPUT_COLUMNS), inputs).withColumn(
        "characters", F.length("text").cast("long")
    )

    text, length = F.col("text"), F.col("characters")
    hashes = [
        F.conv(F.substring("digest", 8 * index + 1, 8), 16, 10).cast("long")
        for index in range(4)
    ]
    splits = [value % (length + 1) for value in hashes[:2]]
    is_plain = (length == 0) | (hashes[2] % 100 >= config.percent)
    for sentinel in config.sentinels:
        is_plain |= text.contains(sentinel)
    form = (
        F.when(is_plain, PLAIN)
        .when(hashes[3] % 100 < config.spm_percent, SPM)
        .otherwise(PSM)
    )
    splits_df = prepared_df.withColumns(
        {"form": form, "first": F.least(*splits), "second": F.greatest(*splits)}
    )

    is_fim = F.col("form") != PLAIN
    return splits_df.select(
        "row.*",
        fim_udf("text", "form", "first", "second").alias("text"),
        "form",
        "characters",
        F.when(is_fim, F.col("first")).alias("prefix_chars"),
        F.when(is_fim, F.col("second") - F.col("first")).alias("middle_chars"),
    )


def restore_text(text: Column, form: Column, config: FimConfig = FimConfig()) -> Column:
    """Recover the original text using only the ``text`` and ``form`` produced by :func:`apply_fim`."""
    sentinels = config.marks

    @F.arrow_udf("string")
    def restore_udf(texts: pa.Array, forms: pa.Array) -> pa.Array:
        return _transform_texts(
            texts, lambda buffer, row_form: restore(buffer, sentinels, row_form), forms
        )

    return restore_udf(F.coalesce(text, F.lit("")), form)


def rearrange(
    buffer: bytearray,
    sentinels: list[bytes],
    form: str,
    middle_start: int,
    middle_end: int,
) -> None:
    """Convert the UTF-8 text in ``buffer`` to ``form`` in place. The middle span's bounds are in code points."""
    prefix_sentinel, middle_sentinel, suffix_sentinel = sentinels
    middle = _skip_characters(buffer, 0, middle_start)
    suffix = _skip_characters(buffer, middle, middle_end - middle_start)
    buffer[suffix:suffix] = suffix_sentinel
    buffer[middle:middle] = middle_sentinel
    buffer[:0] = prefix_sentinel
    middle = middle + len(prefix_sentinel)
    suffix = suffix + len(prefix_sentinel) + len(middle_sentinel)
    rotate(buffer, middle if form == PSM else 0, suffix)


def restore(buffer: bytearray, sentinels: list[bytes], form: str) -> None:
    """Undo :func:`rearrange` in place. Raises ``ValueError`` if a sentinel is missing."""
    prefix, middle, suffix = map(buffer.index, sentinels)
    rotate(buffer, suffix, middle if form == PSM else prefix)
    # Find all offsets first: deleting a sentinel joins two spans, which could create a false match.
    for offset, sentinel in reversed(
        [(buffer.index(sentinel), sentinel) for sentinel in sentinels]
    ):
        del buffer[offset : offset + len(sentinel)]


def rotate(buffer: bytearray, start: int, split: int) -> None:
    """Swap ``buffer[start:split]`` and ``buffer[split:]`` in place."""
    _reverse(buffer, start, split)
    _reverse(buffer, split, len(buffer))
    _reverse(buffer, start, len(buffer))


def _reverse(buffer: bytearray, start: int, end: int) -> None:
    while step := min(_CHUNK_BYTES, (end - start) // 2):
        left = slice(start, start + step)
        right = slice(end - step, end)
        buffer[left], buffer[right] = buffer[right][::-1], buffer[left][::-1]
        start, end = left.stop, right.start


def _skip_characters(buffer: bytearray, start: int, count: int) -> int:
    """Return the byte offset ``count`` code points after ``start``, skipping continuation bytes (10xxxxxx)."""
    for offset in range(start, len(buffer), _CHUNK_BYTES):
        chunk = buffer[offset : offset + _CHUNK_BYTES]
        char_starts = (
            range(len(chunk))
            if chunk.isascii()
            else np.flatnonzero(np.frombuffer(chunk, np.uint8) >> 6 != 2)
        )
        if count < len(char_starts):
            return offset + int(char_starts[count])
        count -= len(char_starts)
    return len(buffer)


def _transform_texts(
    texts: pa.Array, transform: Callable[..., None], forms: pa.Array, *args: pa.Array
) -> pa.Array:
    """Apply the in-place ``transform`` to each PSM or SPM text, passing its bytes, format and per-row ``args``."""
    output, offsets = bytearray(), [0]
    for text, form, *row_args in zip(
        texts, *(column.to_pylist() for column in (forms, *args)), strict=True
    ):
        buffer = bytearray(text.as_buffer())
        if form in (PSM, SPM):
            transform(buffer, form, *row_args)
        output += buffer
        offsets.append(len(output))
    return to_binary_array(np.frombuffer(output, np.uint8), np.array(offsets)).view(
        pa.string()
    )
