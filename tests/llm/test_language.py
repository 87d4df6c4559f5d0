"""Tests for language identification, using held-out accuracy and synthetic languages."""

import math
import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from reelworks.llm import language, queries
from reelworks.llm.language import (
    build_codewords,
    drop_unidentified,
    fit_identifier,
    identify_languages,
)
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_text(rng: random.Random, lang: int, num_words: int) -> str:
    """Generate text in a synthetic language. Adjacent languages use overlapping ranges of the alphabet."""
    letters = "abcdefghijklmnopqrstuvwxyz"[2 * lang : 2 * lang + 6]
    return " ".join("".join(rng.choices(letters, k=4)) for _ in range(num_words))


def generate_corpus(num_languages: int, seed: int = 0) -> list[tuple]:
    rng = random.Random(seed)
    langs = list(range(num_languages)) * 40
    return [
        (i, generate_text(rng, lang, rng.randint(5, 60)), f"l{lang}")
        for i, lang in enumerate(langs)
    ]


def reference_predict_language(identifier, text: str) -> tuple[str, float]:
    """Return the language and score of lowercase text without punctuation, looping over n-grams and code bits."""

    def hash_ngrams(word: str, size: int) -> list[int]:
        padded = f" {word} ".encode()
        multiplier = int(language._HASH_MULTIPLIERS[size - 1])
        ngrams = (
            int.from_bytes(padded[start : start + size], "big")
            for start in range(len(padded) - size + 1)
        )
        return [ngram * multiplier % 2**32 >> 15 for ngram in ngrams]

    buckets = [
        bucket
        for word in text.split()
        for size in (1, 2, 3, 4)
        for bucket in hash_ngrams(word, size)
    ]
    length = sum(len(word.encode()) + 2 for word in text.split())
    features = [
        *(
            sum(float(profile[bucket]) for bucket in buckets)
            for profile in identifier.profiles
        ),
        length,
    ]
    margins = [
        np.dot(features, weights) / math.sqrt(length)
        for weights in identifier.weights.T
    ]
    losses = [
        sum(
            weight * math.log1p(math.exp(-bit * margin))
            for weight, bit, margin in zip(*params, margins, strict=True)
        )
        for params in zip(identifier.reliability, identifier.code, strict=True)
    ]
    best = np.argmin(losses)
    fourgrams = [
        bucket
        for word in text.split()
        if not word.isdigit()
        for bucket in hash_ngrams(word, 4)
    ]
    coverage_ratio = (sum(identifier.familiar[best][fourgrams]) + 8) / (
        identifier.usual[best] * len(fourgrams) + 8
    )
    posterior = 1 / sum(math.exp(2 * (losses[best] - loss)) for loss in losses)
    return identifier.languages[best], posterior * min(coverage_ratio / 0.6, 1)


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [(None, None, "l0"), (1, "?", "none"), (2, "x", None)]
    return fit_identifier(
        create_df(spark, generate_corpus(4) + invalid_rows, LABELLED_SCHEMA)
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 16, 100])
def test_codewords_differ_in_at_least_half_their_bits_and_no_bit_is_constant(languages):
    codewords = build_codewords(languages)
    assert (
        min((a != b).sum() for a, b in combinations(codewords, 2))
        >= codewords.shape[1] / 2
    )
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decode_corrects_single_bit_errors_and_is_uniform_for_zero_margins(identifier):
    for index, codeword in enumerate(identifier.code):
        flipped = 5 * codeword * (1 - 2 * np.eye(len(codeword)))
        assert (identifier.decode(flipped)[0] == index).all()
    assert identifier.decode(np.zeros((1, 7)))[1] == pytest.approx(0.25)


def test_learns_many_languages_from_bounded_sample(spark):
    model = fit_identifier(
        create_df(spark, generate_corpus(9), LABELLED_SCHEMA), sample_per_language=20
    )
    rows = identify_languages(
        create_df(spark, generate_corpus(9, seed=1), LABELLED_SCHEMA), model
    ).collect()
    assert np.mean([row.lang == row.lang_pred for row in rows]) >= 0.98


def test_features_and_decoding_match_reference(spark, identifier):
    rng = random.Random(4)
    texts = [
        f"{generate_text(rng, n % 5, n % 7 + 1)} {generate_text(rng, n % 3, n % 4)} 2025"
        for n in range(60)
    ]
    texts += ["e", "é語 abcd", "слово " * 9]
    actual_df = identify_languages(
        create_df(spark, list(enumerate(texts))), identifier
    ).select("doc_id", "lang_pred", "score")
    expected = [
        (n, *reference_predict_language(identifier, text))
        for n, text in enumerate(texts)
    ]
    assert_same_rows(actual_df, expected, tolerance=1e-4)


def test_logistic_regressions_converge_when_fitted_in_batches(spark, monkeypatch):
    monkeypatch.setattr(language, "_CURVATURE_CELLS", 32)
    labels = np.arange(300) % 3
    features = np.random.default_rng(0).normal(size=(300, 4)) + np.identity(4)[labels]
    train_df = create_df(
        spark,
        list(zip(labels.tolist(), features.tolist())),
        "label long, evidence array<double>",
    )
    weights = language._fit_logistic_regressions(train_df, build_codewords(3))
    signs = build_codewords(3)[labels]
    assert features.T @ (
        signs / (1 + np.exp(signs * (features @ weights)))
    ) == pytest.approx(weights, abs=1e-3)


def test_unknown_languages_are_marked_ambiguous_and_dropped(spark, sample_dir):
    rng = random.Random(5)
    # Synthetic Russian and Arabic sentences, plus random letters.
    unknown_texts = [
        "Сегодня в городе идёт дождь, и никто не выходит из дома. " * 40,
        "السماء صافية اليوم في المدينة. " * 60,
    ]
    unknown_texts += [
        " ".join(
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9)))
            for _ in range(400)
        )
    ]
    model = fit_identifier(queries.read(spark, sample_dir))
    docs = create_df(spark, list(enumerate(unknown_texts)))
    for row in identify_languages(docs, model).collect():
        assert (
            row.ambiguous and row.lang_pred in model.languages and 0 < row.score < 0.3
        )
    assert drop_unidentified(docs, model).isEmpty()


def test_prediction_uses_full_text(spark, identifier):
    rng = random.Random(2)
    text = generate_text(rng, 0, 2000) + " " + generate_text(rng, 3, 20_000)
    assert (
        identify_languages(create_df(spark, [(1, text)]), identifier).first().lang_pred
        == "l3"
    )


def test_scores_edge_cases_and_drops_ambiguous_rows(spark, identifier):
    unambiguous_rows = [row[:2] for row in generate_corpus(4, seed=3)]
    docs = with_clashing_columns(
        create_df(
            spark,
            [
                *make_edge_case_documents(),
                (20, "12 + 3!"),
                (21, "甲"),
                *unambiguous_rows,
            ],
        )
    )
    docs = docs.selectExpr("*", "'mine' AS score")
    rows = identify_languages(docs, identifier).collect()
    assert identifier.languages == ("l0", "l1", "l2", "l3")
    for row in rows:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred != "und") == has_letter == (0 < row.score <= 1)
    assert [row.ambiguous for row in rows if row.text == "甲"] == [True]
    filtered_df = drop_unidentified(docs, identifier)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [row[:2] for row in rows if not row.ambiguous],
    )
    assert set(unambiguous_rows) <= {row[:2] for row in rows if not row.ambiguous}


@pytest.mark.parametrize(
    ("labelled", "expected"),
    [([], ("und", 0.0, True)), ([(1, "word", "xx")], ("xx", 1.0, False))],
)
def test_fewer_than_two_languages(spark, labelled, expected):
    model = fit_identifier(create_df(spark, labelled, LABELLED_SCHEMA))
    assert (
        identify_languages(create_df(spark, [(1, "text")]), model).first()[2:]
        == expected
    )
    assert identify_languages(create_df(spark, []), model).collect() == []


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = create_df(
        spark,
        [
            (1, "some words", None),
            (2, "12 + 3", None),
            (3, None, None),
            (None, "x", None),
        ],
        LABELLED_SCHEMA,
    )
    filtered_df = drop_unidentified(docs, fit_identifier(docs))
    assert_same_rows(filtered_df, [(1, "some words", None), (None, "x", None)])
    assert_same_rows(
        drop_unidentified(docs.drop("lang"), fit_identifier(docs.drop("lang"))),
        filtered_df.drop("lang"),
    )


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 3)
    with pytest.raises(ValueError, match="languages"):
        fit_identifier(create_df(spark, generate_corpus(4), LABELLED_SCHEMA))


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: zlib.crc32(str(i).encode()) % 3 == 1 for i in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
    assert np.mean([row.ambiguous for row in rows]) <= 0.02
