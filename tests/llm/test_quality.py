"""Tests for the quality classifier against a Python reference and on held-out documents."""

import math
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelworks.llm import quality, queries
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    create_df,
    make_edge_case_documents,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    disable_coalescing_and_broadcast,
    collect_rows,
)

LABELS_SCHEMA = "doc_id long, quality int"


def compute_text_statistics(text: str | None) -> list[float]:
    text, prose_punct = text or "", ".,;:'\"()-"
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    characters = "".join(words)
    trigrams = [
        tuple(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    lines = [
        line
        for line in (line.strip(string.whitespace) for line in text.split("\n"))
        if line
    ]
    char_classes = (
        string.ascii_uppercase,
        string.digits,
        prose_punct,
        set(string.punctuation) - set(prose_punct),
    )
    sizes = (
        len(words),
        len(characters) / max(len(words), 1),
        len(words) / max(len(lines), 1),
    )
    ratios = [
        *[
            (sum(character in char_class for character in characters), characters)
            for char_class in char_classes
        ],
        (len(text) - len(characters), text),
        (sum(len(word) <= 3 for word in words), words),
        (sum(not any(map(str.isalpha, word)) for word in words), words),
        (sum(word[-1] in ".?。？" for word in words), words),
        (len(set(words)), words),
        (max(Counter(words).values(), default=0), words),
        (len(trigrams) - len(set(trigrams)), trigrams),
        (len(lines) - len(set(lines)), lines),
    ]
    return [
        *map(math.log1p, sizes),
        *(math.asin(math.sqrt(count / max(len(items), 1))) for count, items in ratios),
    ]


def reference_scores(docs: list[tuple], labels: list[tuple]) -> list[float]:
    """Compute reference discriminant scores on standardised features, using explicit inverses and determinants."""
    features, labels = np.array(
        [compute_text_statistics(text) for _, text in docs]
    ), set(labels)
    class_masks = [
        [doc_id is not None and (doc_id, label) in labels for doc_id, _ in docs]
        for label in (0, 1)
    ]
    labelled = np.concatenate([features[mask] for mask in class_masks])
    features = features / np.where(labelled.var(axis=0) > 1e-9, labelled.std(axis=0), 1)
    covariances = [np.cov(features[mask].T, bias=True) for mask in class_masks]
    pooled = np.average(covariances, axis=0, weights=np.sum(class_masks, axis=1))
    log_scores = []
    for mask, covariance in zip(class_masks, covariances, strict=True):
        blended = 0.2 * covariance + 0.8 * pooled
        centered = features - features[mask].mean(axis=0)
        shrunk = 0.95 * blended + 0.05 * max(
            blended.diagonal().mean(), 1 / len(labelled)
        ) * np.identity(len(pooled))
        distances = np.einsum("ij,jk,ik->i", centered, np.linalg.inv(shrunk), centered)
        log_scores.append(
            math.log(sum(mask) + 1) - (np.linalg.slogdet(shrunk)[1] + distances) / 2
        )
    return np.exp(log_scores[1] - np.logaddexp(*log_scores)).tolist()


def fit_and_score(docs, labels):
    features_df = quality.with_text_statistics(docs)
    return quality.score_quality(
        features_df, quality.fit_discriminant(features_df, labels)
    )


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_statistics_match_reference(spark):
    rows = [
        *make_edge_case_documents(),
        (20, "Same line.\n\n Same line.\r\nA b c a b c a b c | 42%!! 好。"),
    ]
    for text, statistics in collect_rows(
        quality.with_text_statistics(create_df(spark, rows)).drop("doc_id")
    ):
        assert statistics == pytest.approx(compute_text_statistics(text))


def test_query_matches_reference_and_is_accurate_on_held_out_documents(
    spark, sample_dir
):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    scores = reference_scores(
        docs, [label for label in labels.items() if not is_held_out(label[0])]
    )
    expected = [
        (doc_id, is_held_out(doc_id), score, int(score >= 0.3))
        for (doc_id, _), score in zip(docs, scores, strict=True)
    ]
    actual = collect_rows(queries.quality_scores(spark, sample_dir))
    assert_same_rows(actual, expected, tolerance=1e-6)
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in actual
            if held_out and labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= 0.75 * len(predictions) > 0


def test_handles_edge_case_documents_and_labels(spark):
    docs = make_edge_case_documents()
    labels = [
        (0, 0),
        (1, 0),
        (1, 0),
        (8, 0),
        (3, 0),
        (3, 1),
        (5, 1),
        (9, 1),
        (None, 1),
        (4, None),
        (6, 7),
        (99, 1),
    ]
    with disable_coalescing_and_broadcast(spark):
        result = fit_and_score(
            with_clashing_columns(create_df(spark, docs)),
            with_clashing_columns(create_df(spark, labels, LABELS_SCHEMA)),
        )
        assert result.columns == [
            "doc_id",
            "text",
            *CLASHING_COLUMNS,
            "statistics",
            "score",
            "predicted",
        ]
        expected = [
            (*doc, score)
            for doc, score in zip(docs, reference_scores(docs, labels), strict=True)
        ]
        assert_same_rows(
            result.select("doc_id", "text", "score"), expected, tolerance=1e-6
        )


def test_ignores_existing_quality_column_in_documents(spark):
    docs = create_df(
        spark, [(1, "Plain words, in a sentence."), (2, "$$$ | ### | 000")]
    )
    docs = docs.withColumns(
        {"quality": F.col("doc_id") - 1, "score": F.lit("old"), "statistics": F.lit(0)}
    )
    result = fit_and_score(docs, create_df(spark, [(1, 1), (2, 0)], LABELS_SCHEMA))
    assert_same_rows(
        result.select("doc_id", "quality", "predicted"), [(1, 0, 1), (2, 1, 0)]
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0), (1, 0)], 0.25)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    result = fit_and_score(
        create_df(spark, make_edge_case_documents()),
        create_df(spark, labels, LABELS_SCHEMA),
    )
    assert [row.score for row in result.collect()] == pytest.approx(
        [score] * len(make_edge_case_documents())
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        fit_and_score(
            create_df(spark, []), create_df(spark, [(1, 1)], LABELS_SCHEMA)
        ).collect()
        == []
    )
