"""WordPiece token counts in linear time (Song et al., "Fast WordPiece Tokenization", 2021).

Greedy WordPiece tokenization repeatedly takes the longest matching piece. A plain trie finds it but
must backtrack after every mismatch. In this automaton, each trie node has a precomputed failure link
(the node where matching resumes) and failure pop count (the number of pieces a mismatch completes),
so every character is read once and no piece is ever materialized.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.llm.words import WordCache, split_words, slice_text_batches

CONTINUATION_PREFIX = "##"

_SENTENCEPIECE_WORD_START = "▁"
# A word is a single punctuation mark or ASCII symbol, or a run of other non-whitespace characters.
_WORD = regex.compile(r"[^\s\p{P}$+<=>^`|~]+|\S")
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
_WORD_ROOT = 0
_CONTINUATION_ROOT = 1
_NO_LINK = -1


class WordPieceCounter:
    """Longest-match automaton for a vocabulary whose continuation pieces start with ``##``."""

    def __init__(self, vocabulary: Iterable[str]):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary if piece}
        self._links = [_NO_LINK] * len(self._children)
        self._popped = [0] * len(self._children)
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                link = (
                    (_CONTINUATION_ROOT, 1)
                    if node in terminal_nodes
                    else self._inherited_link(parent, character)
                )
                self._links[node], self._popped[node] = link
                queue.append(node)

    def count(self, word: str) -> int | None:
        """Return the number of pieces in a non-empty word, or None if greedy matching cannot tokenize it."""
        children = self._children
        failure_links = self._links
        pop_counts = self._popped
        node, num_pieces = _WORD_ROOT, 0
        for character in word:
            while (child := children[node].get(character)) is None:
                num_pieces = num_pieces + pop_counts[node]
                node = failure_links[node]
                if node == _NO_LINK:
                    return None
            node = child
        while node != _CONTINUATION_ROOT:
            num_pieces = num_pieces + pop_counts[node]
            node = failure_links[node]
            if node == _NO_LINK:
                return None
        return num_pieces

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _CONTINUATION_ROOT if is_continuation else _WORD_ROOT
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _inherited_link(self, parent: int, character: str) -> tuple[int, int]:
        """Follow the parent's failure links until ``character`` matches, accumulating the pop counts."""
        node = self._links[parent]
        num_pieces = self._popped[parent]
        while node != _NO_LINK and character not in self._children[node]:
            num_pieces = num_pieces + self._popped[node]
            node = self._links[node]
        return (
            (_NO_LINK, 0)
            if node == _NO_LINK
            else (self._children[node][character], num_pieces)
        )


def read_vocabulary(path: str) -> list[str]:
    """Read a WordPiece vocabulary from a text file with one piece per line, or from a SentencePiece ``.model``.

    Model pieces with the word-start marker begin a word, and the rest are continuations. Single
    characters can be both, because the model can encode the start of a word as a standalone marker.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    regular_ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    vocabulary = set()
    for piece in map(model.id_to_piece, regular_ids):
        stripped = piece.removeprefix(_SENTENCEPIECE_WORD_START)
        if stripped and _SENTENCEPIECE_WORD_START not in stripped:
            vocabulary.add(
                CONTINUATION_PREFIX + stripped if stripped == piece else stripped
            )
            vocabulary.update(piece if len(piece) == 1 else ())
    return sorted(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row, without a shuffle.

    Words are split on whitespace, and each punctuation mark counts as a word. A word that cannot be
    tokenized counts as one unknown token, regardless of length. Null or empty texts have zero counts.
    Rows with null or duplicate ids are still counted, and other columns are ignored. A very long text is
    processed in full by a single task. Empty input produces no rows.
    """
    automaton = WordPieceCounter(vocabulary)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(
            lambda chunks: [_count_chunk(automaton, chunk) for chunk in chunks]
        )
        for batch in slice_text_batches(batches):
            chunks = split_words(batch["text"])
            counts = np.array(cache.results(chunks.distinct), np.int64).reshape(
                -1, len(_COUNT_COLUMNS)
            )
            yield pa.record_batch(
                [batch["doc_id"], *map(chunks.totals, counts.T)],
                ["doc_id", *_COUNT_COLUMNS],
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text").toDF("doc_id", "text")
    return texts.mapInArrow(
        count_batches, ", ".join(f"{name} long" for name in ("doc_id", *_COUNT_COLUMNS))
    )


def _count_chunk(automaton: WordPieceCounter, chunk: bytes) -> tuple[int, int, int]:
    text = chunk.decode(errors="replace")
    piece_counts = [
        automaton.count(word)
        for word in ([text] if text.isalpha() else _WORD.findall(text))
    ]
    num_unknown = piece_counts.count(None)
    return len(piece_counts), sum(filter(None, piece_counts)) + num_unknown, num_unknown
