"""Language-agnostic document statistics for quality filtering, transformed to be approximately normal.

Counts and averages are log-transformed. Proportions use the arcsine square root transform, which
stabilizes their variance and stays finite at 0 and 1.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelworks.llm.words import (
    Words,
    to_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    shingle_sets,
    split_words,
)

_PROSE_PUNCTUATION = ".,;:'\"()-"
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": _PROSE_PUNCTUATION,
    "symbols": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ),
}
_SHORT_WORD_LENGTH = 3
_PHRASE_WORDS = 3

SIZE_STATISTICS = ("words", "word_length", "words_per_line")
RATIO_STATISTICS = (
    *_CHARACTER_CLASSES,
    *(
        "white_space",
        "short_words",
        "words_without_letter",
        "sentence_ends",
        "distinct_words",
        "commonest_word",
    ),
    *("repeated_phrases", "repeated_lines"),
)
STATISTICS = (*SIZE_STATISTICS, *RATIO_STATISTICS)


def transformed_statistics(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry in ``STATISTICS``. Texts must be valid UTF-8."""
    raw = raw_statistics(texts)
    sizes, ratios = (
        [raw[name] for name in names] for names in (SIZE_STATISTICS, RATIO_STATISTICS)
    )
    return np.concatenate([np.log1p(sizes), np.arcsin(np.sqrt(ratios))]).T


def raw_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the untransformed ``STATISTICS`` for each text. Ratios with a zero denominator are 0."""
    words = split_words(texts)
    vocabulary = words.distinct.view(pa.string())
    word_count = np.diff(words.offsets)
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    total_chars = pc.utf8_length(texts).to_numpy()
    word_chars = words.totals(word_lengths)
    data, offsets = to_bytes_and_offsets(words.distinct)
    distinct_count, top_word_count = _distinct_and_top_word_counts(words)
    phrase_count = np.maximum(word_count - _PHRASE_WORDS + 1, word_count > 0)
    lines = _lines(texts)
    line_count = np.diff(lines.offsets)

    def compute_char_ratio(chars: str) -> np.ndarray:
        in_class = np.isin(np.arange(256), list(chars.encode()))
        return _ratio(words.totals(segment_sums(in_class[data], offsets)), word_chars)

    def compute_word_ratio(pattern: str) -> np.ndarray:
        return _ratio(
            words.totals(
                pc.match_substring_regex(vocabulary, pattern).to_numpy(
                    zero_copy_only=False
                )
            ),
            word_count,
        )

    return {
        "words": word_count,
        "word_length": _ratio(word_chars, word_count),
        "words_per_line": _ratio(word_count, line_count),
        **{
            name: compute_char_ratio(chars)
            for name, chars in _CHARACTER_CLASSES.items()
        },
        "white_space": _ratio(total_chars - word_chars, total_chars),
        "short_words": _ratio(
            words.totals(word_lengths <= _SHORT_WORD_LENGTH), word_count
        ),
        "words_without_letter": compute_word_ratio(r"^\PL*$"),
        "sentence_ends": compute_word_ratio("[.?。？]$"),
        "distinct_words": _ratio(distinct_count, word_count),
        "commonest_word": _ratio(top_word_count, word_count),
        "repeated_phrases": _ratio(
            phrase_count - shingle_sets(words, _PHRASE_WORDS).sizes(), phrase_count
        ),
        "repeated_lines": _ratio(
            line_count - _distinct_and_top_word_counts(lines)[0], line_count
        ),
    }


def _lines(texts: pa.Array) -> Words:
    """Return the non-blank lines as a ``Words`` structure, treating each line as one word."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    is_nonblank = pc.binary_length(lines).to_numpy() > 0
    encoded = lines.dictionary_encode()
    offsets = lengths_to_offsets(is_nonblank)[line_lists.offsets.to_numpy()]
    return Words(encoded.dictionary, encoded.indices.to_numpy()[is_nonblank], offsets)


def _distinct_and_top_word_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word count and the count of its most frequent word."""
    keys, counts = np.unique(
        offsets_to_segment_ids(words.offsets) << 32 | words.codes, return_counts=True
    )
    max_counts = np.zeros(len(words.offsets) - 1, np.int64)
    np.maximum.at(max_counts, keys >> 32, counts)
    return np.bincount(keys >> 32, minlength=len(max_counts)), max_counts


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
