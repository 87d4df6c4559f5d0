"""Tests for PII detection against Python regular expressions. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from reelworks.llm import queries
from reelworks.llm.personal_data import BootstrapConfig, find_personal_data, redact
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, disable_coalescing_and_broadcast


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_pii_values(spark, texts, **options) -> list[list[tuple]]:
    rows = (
        find_personal_data(create_df(spark, list(enumerate(texts))), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in rows
    ]


def test_rules_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_d@e.f",
        "@",
        ".",
        "-",
        " ",
        "+1",
        "255",
        "256",
        "007",
        "1.2.3.4",
        "(555)",
        "😀",
        "x",
        "\n",
    ]
    fragments += ["4111111111111111", "4111 1111-1111 1111", "+44 20 7946 0000", "9"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)]
    rows = (
        [row for row in make_edge_case_documents() if row[0] != 8]
        + list(enumerate(texts))
        + [(None, "a@b.c")] * 2
    )
    docs = with_clashing_columns(create_df(spark, rows)).withColumn("spans", F.lit(1))
    with disable_coalescing_and_broadcast(spark):
        actual = find_personal_data(docs).collect()
    assert len(actual) == len(rows) and list(actual[0].asDict()) == docs.columns
    for row in actual:
        rule_spans = [
            tuple(span)[:3] for span in row.spans if span.kind in REFERENCE_RULES
        ]
        assert rule_spans == reference_spans(row.text)
        for span in row.spans[len(rule_spans) :]:
            assert all(
                span.end <= start or end <= span.start for _, start, end in rule_spans
            )


def test_long_inputs_run_in_linear_time_without_stack_overflow(spark):
    texts = [
        "a" * 500_000 + " x@y.org",
        "1 " * 200_000,
        "b@" + "c." * 100_000 + "d",
        "1.2.3.4, " * 20_000,
    ]
    actual = detect_pii_values(spark, texts)
    assert actual[:3] == [[("email", "x@y.org")], [], [("email", texts[2])]]
    assert actual[3] == [("ip", "1.2.3.4")] * 20_000


def test_bootstrapping_iteratively_learns_patterns_and_identifiers_from_seeds(spark):
    seeds = [f"Phone: +1 202 555 01{n:02}" for n in range(60)]
    two_pattern_texts = [f"phone 555-01{n:02} weekdays" for n in range(15)]
    orders = [f"order 20240{n:03} and order +1 202 555 01{n % 3:02}" for n in range(30)]
    duplicates = ["lucky +1 202 555 0199"] * 50
    eval_texts = [
        "PHONE (202) 555-0177.",
        "try 555 0188 weekdays",
        "lucky 555-0166",
        "phone calls in 2024",
    ]
    texts = eval_texts + seeds + two_pattern_texts + orders + duplicates
    actual = detect_pii_values(spark, texts)
    assert actual[:4] == [
        [("likely_phone", "(202) 555-0177")],
        [("likely_phone", "555 0188")],
        [],
        [],
    ]
    assert not any(value.startswith("20240") for spans in actual for _, value in spans)
    assert detect_pii_values(spark, texts, bootstrap=BootstrapConfig(steps=1))[1] == []


def test_custom_seeds_detect_pii_kind_without_rule(spark):
    seeds = create_df(
        spark,
        [("badge", f"EMP-{n:05}") for n in range(12)] + [(None, None)],
        "kind string, value string",
    )
    actual = detect_pii_values(
        spark, [f"staff badge EMP-{n:05}" for n in range(13)], seeds=seeds
    )
    assert actual == [[("likely_badge", f"EMP-{n:05}")] for n in range(13)]


def test_redaction_replaces_spans_and_merges_overlaps(spark):
    rows = [
        (1, "😀 10.0.0.1 or a@b.org."),
        (2, "to +4222222222222 now"),
        (3, None),
        (4, "clean"),
    ]
    redacted_df = find_personal_data(create_df(spark, rows)).select(
        "doc_id", redact(F.col("text"), F.col("spans"))
    )
    assert_same_rows(
        redacted_df,
        [(1, "😀 [ip] or [email]."), (2, "to [phone] now"), (3, None), (4, "clean")],
    )
    assert find_personal_data(create_df(spark, [])).collect() == []


def test_query_returns_counts_and_digest_of_rule_matches(spark, sample_dir):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(queries.personal_data_spans(spark, sample_dir), expected)
