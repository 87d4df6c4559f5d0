"""Tests for the trigram model against a Python reference for n-gram counting and expectation-maximisation."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelworks.llm import count_routing, ngram_counts, queries, words
from reelworks.llm.language_model import score_documents
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    read_sample_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, disable_coalescing_and_broadcast

SCHEMA = "doc_id long, text string, trains boolean"


def get_trigrams(text: str | None) -> list[tuple]:
    tokens = [None, None, *split_words(text), "\n"]
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


class ReferenceModel:
    def __init__(self, texts):
        trigrams = [trigram for text in texts for trigram in get_trigrams(text)]
        self.counts = Counter(
            trigram[start:] for trigram in trigrams for start in range(3)
        )
        self.contexts = Counter(
            trigram[start:2] for trigram in trigrams for start in range(3)
        )
        self.vocabulary = len({trigram[2] for trigram in trigrams})

    def estimates(self, trigram: tuple) -> tuple[tuple, list[float]]:
        unigram_prob = (self.counts[trigram[2:]] + 0.5) / (
            self.contexts[()] + 0.5 * (self.vocabulary + 1)
        )
        context_counts = [self.contexts[trigram[start:2]] for start in (1, 0)]
        conditional_probs = [
            self.counts[trigram[start:]] / max(n, 1)
            for start, n in zip((1, 0), context_counts, strict=True)
        ]
        return tuple((n.bit_length() + 1) // 2 for n in context_counts), [
            unigram_prob,
            *conditional_probs,
        ]

    def scores(self, text: str | None, weights: np.ndarray) -> tuple:
        estimates = [self.estimates(trigram) for trigram in get_trigrams(text)]
        n_known = sum(self.counts[trigram[2:]] > 0 for trigram in get_trigrams(text))
        base_score = sum(math.log10(probs[0]) for _, probs in estimates)
        return (
            len(estimates),
            n_known,
            base_score,
            sum(math.log10(weights[buckets] @ probs) for buckets, probs in estimates),
        )


def generate_markov_corpus(num_documents: int) -> list[tuple]:
    """Generate synthetic documents in which a token often depends on the previous one or two tokens."""
    rng, rows = random.Random(0), []
    for doc_id in range(100, 100 + num_documents):
        tokens = [rng.randrange(30), rng.randrange(30)]
        for _ in range(rng.randrange(60)):
            tokens.append(
                rng.choice(
                    [
                        rng.randrange(30),
                        (tokens[-1] + 1) % 30,
                        (tokens[-1] + 7 * tokens[-2]) % 30,
                    ]
                )
            )
        rows.append((doc_id, " ".join(f"t{token}" for token in tokens), doc_id % 5 > 0))
    return rows


@pytest.mark.parametrize(
    "fan_out", [2, 3, 512], ids=["three_levels", "two_levels", "one_level"]
)
def test_scores_are_exact_across_many_blocks_and_shards(spark, monkeypatch, fan_out):
    monkeypatch.setattr(count_routing, "FAN_OUT", fan_out)
    monkeypatch.setattr(ngram_counts, "SHARD_ENTRIES", 9000)
    monkeypatch.setattr(words, "SLICE_BYTES", 3000)
    rows = [
        (*row, [True, False, None][i % 3])
        for i, row in enumerate(make_edge_case_documents())
    ] + generate_markov_corpus(200)
    with disable_coalescing_and_broadcast(spark):
        scores, weights, size = score_documents(
            with_clashing_columns(create_df(spark, rows, SCHEMA)), F.col("trains")
        )
    reference = ReferenceModel(text for _, text, is_train in rows if is_train)
    assert (size.tokens, size.vocabulary) == (
        reference.contexts[()],
        reference.vocabulary,
    )
    expected = [
        (doc_id, not is_train, *reference.scores(text, weights))
        for doc_id, text, is_train in rows
    ]
    assert_same_rows(scores.drop("perplexity"), expected)
    next_tokens = [
        *{ngram[0] for ngram in reference.counts if len(ngram) == 1},
        "never seen",
    ]
    for context in [(None, None), ("t1", "t2"), ("unseen", "t2"), ("t2", "unseen")]:
        estimates = [reference.estimates((*context, token)) for token in next_tokens]
        assert sum(
            weights[buckets] @ probs for buckets, probs in estimates
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("owners", "levels"), [(0, 1), (512, 1), (513, 2), (9000, 2), (20_000_000, 3)]
)
def test_routing_fan_out_is_bounded(owners, levels):
    route = count_routing.Route.to(owners)
    assert (
        route.levels == levels
        and route.fan_out <= 512
        and owners <= route.nodes <= 1.1 * owners + 1
    )


def test_weights_match_likelihood_of_leave_one_out_fit(spark):
    rows = generate_markov_corpus(80)
    scores, weights, _ = score_documents(
        create_df(spark, rows, SCHEMA), F.col("trains")
    )
    texts = [text for _, text, is_train in rows if is_train]
    models = [ReferenceModel(texts[:i] + texts[i + 1 :]) for i in range(len(texts))]
    estimates = [
        model.estimates(trigram)
        for model, text in zip(models, texts, strict=True)
        for trigram in get_trigrams(text)
    ]
    best_loglik = actual_loglik = 0.0
    for bucket in {buckets for buckets, _ in estimates}:
        probs = np.array([values for buckets, values in estimates if buckets == bucket])
        em_weights = np.ones(3) / 3
        for _ in range(300):
            em_weights = em_weights * (probs / (probs @ em_weights)[:, None]).mean(
                axis=0
            )
        best_loglik = best_loglik + np.log(probs @ em_weights).sum()
        actual_loglik = actual_loglik + np.log(probs @ weights[bucket]).sum()
    assert actual_loglik == pytest.approx(best_loglik, rel=0.005)
    score, base_score = (
        scores.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert score > 0.9 * base_score


def test_handles_empty_training_set_and_empty_input(spark):
    scores = score_documents(
        create_df(spark, [(1, "a b"), (2, None)]), F.lit(False)
    ).scores
    assert_same_rows(
        scores, [(1, True, 3, 0, 0.0, 0.0, 1.0), (2, True, 1, 0, 0.0, 0.0, 1.0)]
    )
    assert score_documents(create_df(spark, []), F.lit(True)).scores.collect() == []


def test_query_computes_exact_baseline_and_beats_it_on_held_out_documents(
    spark, sample_dir
):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in rows}
    reference = ReferenceModel(text for doc_id, text in rows if not held_out[doc_id])
    actual_df = queries.language_model_scores(spark, sample_dir)
    expected = [
        (
            i,
            held_out[i],
            reference.contexts[()],
            *reference.scores(text, np.ones((16, 16, 3)))[:3],
        )
        for i, text in rows
    ]
    assert_same_rows(
        actual_df.select(
            "doc_id", "held_out", "train_tokens", "n_tokens", "n_known", "base_score"
        ),
        expected,
    )
    score, base_score = (
        actual_df.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert score > base_score
