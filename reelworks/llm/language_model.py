"""Score documents with a trigram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of its trigram, bigram and unigram relative frequencies. The
reliability of an estimate depends on how often its context occurs, so contexts are bucketed by count
and each bucket has its own mixture weights.

The weights are fitted on leave-one-out counts: each training document is removed from the counts and
predicted from the rest. The predictions for all training tokens are binned into a fixed-size histogram,
so the input to expectation-maximisation (EM) does not grow with the corpus.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.llm.frames import store
from reelworks.llm.ngram_counts import (
    DOCUMENTS_SCHEMA,
    Block,
    CorpusSize,
    Documents,
    NgramCounts,
)
from reelworks.llm.words import segment_sums
from reelworks.sources.scratch import new_scratch_path, scratch_scope

ORDER = 3

# Bucket 0 holds unseen contexts; bucket b starts at a context count of 4 ** (b - 1).
_BUCKETS = 16
# An estimate's ratio to the unigram probability is quantised to the nearest power of two; level 0 represents zero.
_LEVELS, _LEVEL_OF_ONE = 64, 20
_GRID_SHAPE = (_BUCKETS,) * (ORDER - 1) + (_LEVELS,) * (ORDER - 1)
_EM_STEPS, _EM_TOLERANCE = 500, 1e-7
_COUNTS_SCHEMA = f"{DOCUMENTS_SCHEMA}, counts array<long>, codes binary, cell array<long>, tokens array<long>"
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


class ScoringResult(NamedTuple):
    """``weights[b, t]`` holds the unigram, bigram and trigram weights for bigram and trigram context buckets ``b``, ``t``."""

    scores: DataFrame
    weights: np.ndarray
    size: CorpusSize


def score_documents(docs: DataFrame, is_training: Column) -> ScoringResult:
    """Train on the rows where ``is_training`` is true, then score all rows.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The unigram
    probability of a token seen c times is ``(c + 0.5) / (N + 0.5 * (V + 1))``, for N training tokens
    and vocabulary size V. This reserves probability mass for one unknown token.

    Each output row has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (unigram log10 probability), ``score`` (interpolated log10 probability) and
    ``perplexity``. Null or empty text yields only the end token. Rows with null or duplicate ids are
    still counted and scored. Without training rows, all scores are 0. Other columns are ignored, and empty
    input yields no rows. A very long text forms a single block and needs about 150 bytes of memory per word.
    """
    path = new_scratch_path(docs.sparkSession, "scores")
    with scratch_scope(docs.sparkSession):
        block_counts, size = _compute_block_counts(docs, is_training)
        cell_counts = block_counts.select(F.inline(F.arrays_zip("cell", "tokens")))
        histogram = (
            cell_counts.groupBy("cell")
            .agg(F.sum("tokens").alias("tokens"))
            .toArrow()
            .sort_by("cell")
        )
        weights = fit_weights(
            histogram["cell"].to_numpy(), histogram["tokens"].to_numpy()
        )

        def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
            ):
                yield _score_block(
                    Documents(row), np.split(_decode_counts(row), ORDER), size, weights
                )

        scores = store(
            block_counts.drop("cell", "tokens").mapInArrow(score_blocks, _SCORE_SCHEMA),
            path,
        )
    return ScoringResult(
        scores.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        ),
        weights,
        size,
    )


def fit_weights(cells: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Fit the mixture weights with EM to maximise the likelihood of the held-out histogram.

    An order with an unseen context gets zero weight. The others get a pseudocount of one, so their
    weights never reach zero and are uniform in buckets with no held-out tokens.
    """
    coordinates = np.unravel_index(cells, _GRID_SHAPE)
    shape = _GRID_SHAPE[: ORDER - 1]
    buckets = np.ravel_multi_index(coordinates[: ORDER - 1], shape)
    levels = np.stack(
        [np.full(len(cells), _LEVEL_OF_ONE), *coordinates[ORDER - 1 :]], axis=1
    )
    ratios = np.where(levels > 0, 2.0 ** (levels - _LEVEL_OF_ONE), 0)
    pseudocounts = np.stack(
        [np.ones(shape), *(np.indices(shape) > 0)], axis=-1
    ).reshape(-1, ORDER)
    weights = pseudocounts / pseudocounts.sum(axis=1, keepdims=True)
    for _ in range(_EM_STEPS):
        responsibilities = weights[buckets] * ratios
        responsibilities *= (token_counts / responsibilities.sum(axis=1))[:, None]
        expected = pseudocounts + np.stack(
            [
                np.bincount(buckets, resp, len(pseudocounts))
                for resp in responsibilities.T
            ],
            axis=1,
        )
        prev_weights = weights
        weights = expected / expected.sum(axis=1, keepdims=True)
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights.reshape(*shape, ORDER)


def _compute_block_counts(
    docs: DataFrame, is_training: Column
) -> tuple[DataFrame, CorpusSize]:
    """Compute each block's per-token n-gram counts and held-out histogram, which suffice for fitting and scoring."""
    path = new_scratch_path(docs.sparkSession, "counted")
    with scratch_scope(docs.sparkSession):
        counts = NgramCounts(docs, is_training, ORDER)
        size = counts.size

        def summarise_block(
            block: Block, ngram_ids: list[np.ndarray], ngram_counts: list[np.ndarray]
        ) -> pa.Table:
            encoded = _encode_counts(np.concatenate(ngram_counts))
            histogram = _tally_leave_one_out(block, ngram_ids, ngram_counts, size)
            return pa.table(
                {
                    **block.columns,
                    **encoded,
                    "cell": [np.flatnonzero(histogram)],
                    "tokens": [histogram[histogram > 0]],
                }
            )

        return store(counts.map_blocks(summarise_block, _COUNTS_SCHEMA), path), size


def _encode_counts(counts: np.ndarray) -> dict[str, list]:
    """Dictionary-encode ``counts``, splitting the indices into byte planes for better compression."""
    encoded = pa.array(counts).dictionary_encode()
    planes = encoded.indices.to_numpy().view(np.uint8).reshape(len(counts), -1).T
    return {"counts": [encoded.dictionary.to_numpy()], "codes": [planes.tobytes()]}


def _decode_counts(row: pa.RecordBatch) -> np.ndarray:
    planes = np.frombuffer(row["codes"][0].as_buffer(), np.uint8).reshape(
        np.int32().itemsize, -1
    )
    return row["counts"][0].values.to_numpy()[planes.T.flatten().view(np.int32)]


def _estimate_probabilities(
    block: Documents, ngram_counts: list[np.ndarray], size: CorpusSize
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the per-token probability estimates for each order and the bucket of each context.

    A context's count is that of the (n-1)-gram ending at the previous token. At the start of a
    document, it is the number of documents.
    """
    context_counts = [
        block.previous(counts, size.documents) for counts in ngram_counts[:-1]
    ]
    unigram = (ngram_counts[0] + 0.5) / (size.tokens + 0.5 * (size.vocabulary + 1))
    conditional = [
        counts / np.maximum(context, 1)
        for counts, context in zip(ngram_counts[1:], context_counts, strict=True)
    ]
    return [unigram, *conditional], [
        np.minimum((np.frexp(context)[1] + 1) // 2, _BUCKETS - 1)
        for context in context_counts
    ]


def _tally_leave_one_out(
    block: Block,
    ngram_ids: list[np.ndarray],
    ngram_counts: list[np.ndarray],
    size: CorpusSize,
) -> np.ndarray:
    """Build the histogram of the block's training tokens, predicting each document from all the others."""
    is_training = block.trains[block.owners]
    loo_counts = [
        counts - _in_document_counts(block, ids) * is_training
        for ids, counts in zip(ngram_ids, ngram_counts, strict=True)
    ]
    doc_lengths = np.diff(block.offsets)[block.owners] * is_training
    loo_size = CorpusSize(
        size.documents - 1, size.tokens - doc_lengths, size.vocabulary
    )
    (unigram, *conditional), buckets = _estimate_probabilities(
        block, loo_counts, loo_size
    )
    cells = np.ravel_multi_index(
        [*buckets, *(_quantise_ratios(estimate / unigram) for estimate in conditional)],
        _GRID_SHAPE,
    )
    return np.bincount(cells[is_training])


def _in_document_counts(block: Block, ngram_ids: np.ndarray) -> np.ndarray:
    """Return the within-document count of the n-gram ending at each token."""
    _, inverse, counts = np.unique(
        block.owners << 32 | ngram_ids, return_inverse=True, return_counts=True
    )
    return counts[inverse]


def _quantise_ratios(ratios: np.ndarray) -> np.ndarray:
    nearest_power = np.frexp(ratios * np.sqrt(0.5))[1]
    return np.where(ratios > 0, (nearest_power + _LEVEL_OF_ONE).clip(1, _LEVELS - 1), 0)


def _score_block(
    block: Documents,
    ngram_counts: list[np.ndarray],
    size: CorpusSize,
    weights: np.ndarray,
) -> pa.RecordBatch:
    estimates, buckets = _estimate_probabilities(block, ngram_counts, size)
    mixture = sum(
        weights[..., order][tuple(buckets)] * estimate
        for order, estimate in enumerate(estimates)
    )
    return pa.record_batch(
        {
            "doc_id": block.doc_ids,
            "held_out": ~block.trains,
            "n_tokens": np.diff(block.offsets),
            "n_known": segment_sums(ngram_counts[0] > 0, block.offsets),
            "base_score": segment_sums(np.log10(estimates[0]), block.offsets),
            "score": segment_sums(np.log10(mixture), block.offsets),
        }
    )
