"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and one binary classifier is trained to predict each bit, so the
correct codeword is still the nearest when a few bits are misclassified. Decoding is loss-weighted
(Escalera, Pujol and Radeva, 2008): each bit contributes according to its classifier's margin and that
classifier's accuracy on the candidate language.

The classifiers are linear in the byte 1- to 4-gram counts of all words in a text. Their weights are
combinations of the per-language n-gram log frequencies, fitted by logistic regression.

The classifiers can only pick the nearest training language: a model trained on English and Spanish is
just as confident on Russian. Scores are therefore penalised when the predicted language's vocabulary
covers a smaller fraction of the text's 4-grams than it did on its training texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.llm.frames import store, text_or_empty, row_struct
from reelworks.llm.matrices import as_lists, as_matrix, sum_over_batches
from reelworks.llm.words import (
    to_bytes_and_offsets,
    offsets_to_segment_ids,
    split_normalised_words,
    segment_sums,
    slice_text_batches,
)
from reelworks.sources.scratch import scratch_scope

UNDETERMINED = "und"
DEFAULT_SAMPLE_PER_LANGUAGE = 5000
DEFAULT_MIN_SCORE = 0.6
# The model takes under 1 MB per language, so this limit bounds the data collected and broadcast.
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 17
_NUM_FEATURES = 2**_FEATURE_BITS
_NO_NGRAM = _NUM_FEATURES
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32
)
_SMOOTHING_WEIGHT = 0.02
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS, _NEWTON_TOLERANCE = 25, 1e-3
# Bit classifiers are fitted together as long as their Hessians total at most this many entries.
_CURVATURE_CELLS = 2**20
# An n-gram is in-vocabulary if seen at least twice and not among the rarest making up this fraction of occurrences.
_RARE_NGRAM_FRACTION = 0.01
# Pseudo-count that smooths coverage, so one unusual word does not make a short text look like an unknown language.
_PRIOR_NGRAMS = 8
# Texts that reach this fraction of the expected n-gram coverage are not penalised. A mix of two training
# languages reaches about half, and should not be treated as an unknown language.
_FULL_COVERAGE_THRESHOLD = 0.6
_PREDICTION_COLUMNS = ("lang_pred", "score", "ambiguous")


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identification model.

    ``code`` and ``reliability`` have shape (languages, bits); ``weights`` maps text features to per-bit margins.
    ``profiles`` and the vocabulary mask ``familiar`` have shape (languages, n-grams). ``usual`` is each
    language's expected coverage: the fraction of in-vocabulary 4-grams in its training texts.
    """

    languages: tuple[str, ...]
    profiles: np.ndarray
    familiar: np.ndarray
    usual: np.ndarray
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language index and score for each text."""
        ngrams = _HashedNgrams(texts)
        labels, confidence = self.decode(ngrams.evidence(self.profiles) @ self.weights)
        vocab_counts, total_counts = ngrams.familiarity(self.familiar, labels)
        relative_coverage = (vocab_counts + _PRIOR_NGRAMS) / (
            total_counts * self.usual[labels] + _PRIOR_NGRAMS
        )
        return labels, confidence * np.minimum(
            relative_coverage / _FULL_COVERAGE_THRESHOLD, 1
        )

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest codeword's index and softmax probability for each row of bit margins."""
        has_bit = self.code > 0
        losses = np.logaddexp(0, -margins) @ (self.reliability * has_bit).T
        losses += np.logaddexp(0, margins) @ (self.reliability * ~has_bit).T
        # Two codewords differ in about half their bits, so twice the loss difference is those bits' mean log odds.
        likelihoods = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return losses.argmin(axis=1), 1 / likelihoods.sum(axis=1)


def build_codewords(num_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language: an exhaustive code for few languages, otherwise Hadamard matrix rows."""
    rows = np.arange(num_languages)[:, None]
    if num_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        bits = np.arange(1, 2 ** max(num_languages - 1, 0)) >> rows & 1
    else:
        bits = (
            np.bitwise_count(rows & np.arange(1, 1 << (num_languages - 1).bit_length()))
            & 1
        )
    return 2.0 * bits - 1


def fit_identifier(
    train_df: DataFrame, sample_per_language: int = DEFAULT_SAMPLE_PER_LANGUAGE
) -> LanguageIdentifier:
    """Fit a language identifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Samples about ``sample_per_language`` full texts per language by hashing ``doc_id`` and ``text``, and
    deduplicates the sample. Empty input or a missing ``lang`` column yields a model with no languages.
    Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages. Only aggregates are collected to the driver.
    """
    if "lang" not in map(str.lower, train_df.columns):
        train_df = train_df.withColumn("lang", F.lit(None).cast("string"))
    valid_df = train_df.where(F.col("lang").isNotNull() & _has_letter())
    doc_counts = dict(sorted(valid_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    languages = tuple(doc_counts)
    codewords = build_codewords(len(doc_counts))
    if not languages:
        return LanguageIdentifier(languages, *np.empty((6, 0)))

    label = F.array_position(F.lit(list(languages)), F.col("lang")) - 1
    sample_fraction = F.get(
        F.lit([sample_per_language / count for count in doc_counts.values()]),
        label.cast("int"),
    )
    hashed_df = valid_df.select(
        label, F.make_valid_utf8("text"), F.xxhash64("doc_id", "text"), sample_fraction
    )
    raw_sample_df = hashed_df.toDF("label", "text", "draw", "share").where(
        F.col("draw") / 2.0**64 + 0.5 <= F.col("share")
    )
    with scratch_scope(train_df.sparkSession):
        sample_df = store(raw_sample_df.dropDuplicates(["draw", "label"]))
        counts = _count_ngrams(sample_df, len(languages))
        profiles = _build_profiles(counts)
        vocab_mask = _common_ngram_mask(counts)
        features_df = store(_extract_features(sample_df, profiles, vocab_mask))
        weights = _fit_logistic_regressions(features_df, codewords)
        coverage = dict(
            features_df.groupBy("label")
            .agg(F.try_divide(F.sum("familiar"), F.sum("counted")))
            .collect()
        )
        expected_coverage = np.array(
            [coverage.get(index) or 0.0 for index in range(len(languages))]
        )
        reliability = _estimate_reliability(features_df, codewords, weights)
    return LanguageIdentifier(
        languages,
        profiles,
        vocab_mask,
        expected_coverage,
        codewords,
        weights,
        reliability,
    )


def identify_languages(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = DEFAULT_MIN_SCORE,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to ``docs``, overwriting columns of the same name.

    Predictions use only the full text and require no shuffle. A score below ``min_score`` is flagged as
    ambiguous, and ties are broken by language name. Texts that are null or contain no letters get ``und``
    with score 0, as do all texts if the model has no languages. Text in an unknown language is assigned
    the nearest training language with a low score. No rows are dropped. A very long text needs about
    fifty times the byte size of its distinct words in memory.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names = pa.array(identifier.languages)
        results = [
            identifier.predict(batch["text"])
            for batch in slice_text_batches([pa.record_batch({"text": texts})])
        ]
        labels, scores = map(np.concatenate, zip(*results, strict=True))
        return pa.StructArray.from_arrays(
            [names.take(labels), pa.array(scores)], ["lang_pred", "score"]
        )

    pred = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if identifier.languages:
        # Mark the UDF nondeterministic so the optimiser does not inline it into a filter and evaluate it twice.
        pred = F.when(
            _has_letter(),
            predict.asNondeterministic()(F.make_valid_utf8(text_or_empty())),
        ).otherwise(pred)
    predictions_df = docs.select(
        row_struct(docs, without=_PREDICTION_COLUMNS), pred.alias("guess")
    )
    return predictions_df.select(
        "row.*", "guess.*", (F.col("guess.score") < min_score).alias("ambiguous")
    )


def drop_unidentified(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    min_score: float = DEFAULT_MIN_SCORE,
) -> DataFrame:
    """Drop rows whose language is undetermined or ambiguous, preserving the input schema.

    A model with no languages cannot score texts, so it drops only those that are null or contain
    no letters.
    """
    if not identifier.languages:
        return docs.where(_has_letter())
    predictions_df = identify_languages(
        docs.select(row_struct(docs), "text"), identifier, min_score
    )
    return predictions_df.where((F.col("score") > 0) & ~F.col("ambiguous")).select(
        "row.*"
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


class _HashedNgrams:
    """Hashed n-grams at each byte offset of a batch's distinct, space-padded words, with one row per n-gram length."""

    def __init__(self, texts: pa.Array):
        self.words = split_normalised_words(texts)
        data, self.offsets = to_bytes_and_offsets(
            pc.binary_join_element_wise(b" ", self.words.distinct, b" ", b"")
        )
        remaining = np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(data)
        )
        packed = np.zeros(len(data), np.uint32)
        self.cells = np.empty((_MAX_NGRAM_LENGTH, len(data)), np.intp)
        for step, multiplier in enumerate(_HASH_MULTIPLIERS):
            packed = packed << 8 | np.roll(data, -step)
            self.cells[step] = np.where(
                remaining > step, packed * multiplier >> 32 - _FEATURE_BITS, _NO_NGRAM
            )

    def evidence(self, profiles: np.ndarray) -> np.ndarray:
        """Return each text's features: its log likelihood per profile and its length, all divided by sqrt(length).

        The scaling preserves the sign of each margin and lets confidence grow as sampling noise decreases.
        """
        word_scores = (
            segment_sums(profile.take(self.cells).sum(axis=0), self.offsets)
            for profile in profiles
        )
        lengths = self.words.totals(np.diff(self.offsets))
        return (
            np.stack([*map(self.words.totals, word_scores), lengths], axis=1)
            / np.sqrt(np.maximum(lengths, 1))[:, None]
        )

    def familiarity(
        self, vocab_mask: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's in-vocabulary and total 4-gram counts for its label, ignoring words with no letters."""
        has_letter = pc.match_substring_regex(
            self.words.distinct.view(pa.string()), r"\pL"
        )
        has_letter, vocab_counts = has_letter.to_numpy(zero_copy_only=False), np.zeros(
            len(labels), np.int64
        )

        def count_per_text(mask: np.ndarray) -> np.ndarray:
            return self.words.totals(segment_sums(mask, self.offsets) * has_letter)

        for label in np.unique(labels):
            vocab_counts += count_per_text(vocab_mask[label].take(self.cells[-1])) * (
                labels == label
            )
        return vocab_counts, count_per_text(self.cells[-1] != _NO_NGRAM)


def _count_ngrams(sample_df: DataFrame, num_languages: int) -> np.ndarray:
    """Count the occurrences of each hashed n-gram per language."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ngrams = _HashedNgrams(batch["text"])
            words = ngrams.words
            word_ids = offsets_to_segment_ids(ngrams.offsets)
            labels = batch["label"].to_numpy()[offsets_to_segment_ids(words.offsets)]
            for label in np.unique(labels):
                freqs = np.bincount(
                    words.codes[labels == label], minlength=len(words.distinct)
                )[word_ids]
                counts = np.bincount(
                    ngrams.cells.ravel(),
                    np.tile(freqs, _MAX_NGRAM_LENGTH),
                    _NUM_FEATURES + 1,
                )[:_NUM_FEATURES]
                buckets = np.flatnonzero(counts)
                yield pa.record_batch(
                    {"cell": label * _NUM_FEATURES + buckets, "uses": counts[buckets]}
                )

    totals = (
        sample_df.mapInArrow(count_per_batch, "cell long, uses double")
        .groupBy("cell")
        .agg(F.sum("uses"))
        .toArrow()
    )
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), num_languages * _NUM_FEATURES
    ).reshape(num_languages, -1)


def _build_profiles(counts: np.ndarray) -> np.ndarray:
    """Compute per-language n-gram log frequencies, smoothed towards and centred on the cross-language mean."""
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_freqs = np.log(
        frequencies
        + _SMOOTHING_WEIGHT * frequencies.mean(axis=0)
        + 0.5 / max(counts.sum() / len(counts), 1)
    )
    return np.pad(log_freqs - log_freqs.mean(axis=0), ((0, 0), (0, 1))).astype(
        np.float32
    )


def _common_ngram_mask(counts: np.ndarray) -> np.ndarray:
    """Build each language's vocabulary mask, dropping the long tail so foreign n-grams mostly hit unset buckets."""
    ascending = np.sort(counts, axis=1)
    cutoff = (
        ascending.cumsum(axis=1)
        < _RARE_NGRAM_FRACTION * counts.sum(axis=1, keepdims=True)
    ).sum(axis=1, keepdims=True)
    return np.pad(
        counts >= np.maximum(np.take_along_axis(ascending, cutoff, axis=1), 2),
        ((0, 0), (0, 1)),
    )


def _extract_features(
    sample_df: DataFrame, profiles: np.ndarray, vocab_mask: np.ndarray
) -> DataFrame:
    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ngrams = _HashedNgrams(batch["text"])
            labels = batch["label"].to_numpy()
            columns = [
                labels,
                as_lists(ngrams.evidence(profiles)),
                *ngrams.familiarity(vocab_mask, labels),
            ]
            yield pa.record_batch(columns, ["label", "evidence", "familiar", "counted"])

    features_df = sample_df.mapInArrow(
        featurise, "label long, evidence array<double>, familiar long, counted long"
    )
    return features_df.hint("rebalance")


def _fit_logistic_regressions(
    features_df: DataFrame, codewords: np.ndarray
) -> np.ndarray:
    """Fit one column of L2-regularised weights per bit with Newton's method, aggregating derivatives in Spark."""
    num_features = len(codewords) + 1
    num_bits = codewords.shape[1]
    if (num_groups := math.ceil(num_bits * num_features**2 / _CURVATURE_CELLS)) > 1:
        return np.hstack(
            [
                _fit_logistic_regressions(features_df, group)
                for group in np.array_split(codewords, num_groups, axis=1)
            ]
        )
    weights = np.zeros((num_features, num_bits))

    def compute_derivatives(batch: pa.RecordBatch) -> np.ndarray:
        """Return each bit's log-loss Hessian, with the negative gradient appended as the last column."""
        features = as_matrix(batch["evidence"], num_features)
        signs = codewords[batch["label"].to_numpy()]
        error_probs = np.exp(-np.logaddexp(0, signs * (features @ weights)))
        hessians = np.stack(
            [
                (features.T * variance) @ features
                for variance in (error_probs * (1 - error_probs)).T
            ]
        )
        return np.dstack([hessians, (signs * error_probs).T @ features])

    for _ in range(_NEWTON_STEPS if num_bits else 0):
        sums = sum_over_batches(
            features_df, compute_derivatives, (num_bits, num_features, num_features + 1)
        )
        gradients = sums[..., -1:] - _RIDGE_PENALTY * weights.T[..., None]
        steps = np.linalg.solve(
            sums[..., :-1] + _RIDGE_PENALTY * np.eye(num_features), gradients
        )
        weights += steps[..., 0].T
        if (steps * gradients).sum(axis=1).max() < _NEWTON_TOLERANCE:
            break
    return weights


def _estimate_reliability(
    features_df: DataFrame, codewords: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each bit classifier's smoothed accuracy per language, normalised to sum to 1 across bits."""

    def count_outcomes(batch: pa.RecordBatch) -> np.ndarray:
        labels = batch["label"].to_numpy()
        counts = np.zeros((2, *codewords.shape))
        is_correct = (as_matrix(batch["evidence"], len(weights)) @ weights) * codewords[
            labels
        ] > 0
        np.add.at(
            counts,
            (is_correct.astype(int), labels[:, None], np.arange(codewords.shape[1])),
            1,
        )
        return counts

    num_incorrect, num_correct = sum_over_batches(
        features_df, count_outcomes, (2, *codewords.shape)
    )
    accuracy = (num_correct + 1) / (num_incorrect + num_correct + 2)
    return accuracy / accuracy.sum(axis=1, keepdims=True)
