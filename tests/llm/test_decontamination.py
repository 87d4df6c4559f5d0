"""Tests for containment search against a brute-force comparison of every item and document."""

import random
import string
from functools import cache

import pytest
import regex

from reelworks.llm import queries
from reelworks.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_contamination,
    index_items,
)
from tests.llm.corpus import (
    create_df,
    generate_words,
    make_edge_case_documents,
    read_sample_rows,
    get_shingles,
    with_clashing_columns,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_for_search(text: str | None) -> list[str]:
    unspaced_scripts = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
    token_pattern = rf"[{unspaced_scripts}]|[^{unspaced_scripts}\p{{P}}\p{{Z}}\x09-\x0D{regex.escape(string.punctuation)}]+"
    return regex.findall(token_pattern, (text or "").lower().replace("ß", "ss"))


def brute_force_overlaps(
    docs, items, config: DecontaminationConfig = DecontaminationConfig()
) -> list[tuple]:
    @cache
    def get_text_shingles(text: str | None, width: int) -> frozenset:
        return get_shingles(tokenize_for_search(text), width)

    overlaps = []
    for item_id, item_text in set(items):
        width = min(len(tokenize_for_search(item_text)), config.width)
        item_shingles = get_text_shingles(item_text, width)
        overlaps += [
            (
                doc_id,
                item_id,
                len(get_text_shingles(text, width) & item_shingles),
                len(item_shingles),
            )
            for doc_id, text in docs
        ]
    return [
        (*row, row[2] / row[3])
        for row in overlaps
        if row[3] and row[2] >= config.containment * row[3]
    ]


def contaminated_corpus():
    """Generate documents and benchmark items of varying sizes, embedding all or part of an item in each document."""
    rng = random.Random(0)
    items = [
        generate_words(rng, size)
        for size in (5, 6, 8, 14, 30, 60, 300)
        for _ in range(6)
    ]
    docs = []
    for doc_id in range(100, 400):
        words, item = generate_words(rng, rng.choice([0, 10, 200, 3000])), rng.choice(
            items
        )
        position = rng.randint(0, len(words))
        words[position:position] = item[: rng.randint(len(item) // 2, len(item) + 2)]
        docs.append((doc_id, " ".join(words)))
    return docs, [(item_id, " ".join(words)) for item_id, words in enumerate(items)]


@pytest.mark.parametrize(
    "search",
    [DecontaminationConfig(miss_rate=0), DecontaminationConfig(3, 0.8, 0, 1000)],
    ids=["whole", "in_blocks"],
)
def test_exact_search_finds_all_leaks_at_or_above_threshold(spark, search):
    docs, items = contaminated_corpus()
    expected = brute_force_overlaps(docs, items, search)
    assert 100 < len(expected) < len(docs)
    assert_same_rows(
        find_contamination(
            create_df(spark, docs), create_df(spark, items, ITEMS_SCHEMA), search
        ),
        expected,
    )


@pytest.mark.parametrize(
    "search",
    [
        DecontaminationConfig(),
        DecontaminationConfig(miss_rate=0.1),
        DecontaminationConfig(miss_rate=0.99),
    ],
)
def test_approximate_search_finds_all_full_matches_and_respects_miss_rate(
    spark, search
):
    docs, items = contaminated_corpus()
    actual = set(
        find_contamination(
            create_df(spark, docs), create_df(spark, items, ITEMS_SCHEMA), search
        ).collect()
    )
    expected = set(brute_force_overlaps(docs, items))
    assert {leak for leak in expected if leak[-1] == 1} <= actual <= expected
    assert len(actual) >= (1 - search.miss_rate) * len(expected)


def test_document_sampling_rate_decreases_with_item_size(spark):
    rng = random.Random(1)
    items = [
        (n, " ".join(generate_words(rng, size)))
        for size in (14, 40, 300)
        for n in range(200)
    ]
    [partitions] = index_items(
        create_df(spark, items, ITEMS_SCHEMA), DecontaminationConfig()
    )
    assert [partition.ceiling / 2**64 for partition in partitions] == pytest.approx(
        [0.6, 0.23, 0.03], abs=0.01
    )


def test_finds_short_and_unspaced_items_in_long_documents(spark):
    # Synthetic benchmark questions.
    texts = [
        "capital of Burkina Faso",
        "布基纳法索的首都是哪座城市？",
        "Ouagadougou",
        "首都はどこ",
        "เมืองหลวงคืออะไร",
    ]
    rng = random.Random(2)
    items = list(enumerate(texts))
    prose = " ".join(generate_words(rng, 5000))
    cjk_text = "".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(5000))
    docs = [(n, f"{prose} {cjk_text}{text}{cjk_text} {prose}") for n, text in items]
    docs += [
        (8, f"{prose} capital of Mali, Burkina Faso {cjk_text}首都"),
        (9, f"{cjk_text}布基纳法索的首都，是哪座 城市"),
    ]
    expected = brute_force_overlaps(docs, items)
    assert {row[:2] for row in expected} == {(n, n) for n, _ in items} | {(9, 1)}
    assert_same_rows(
        find_contamination(
            create_df(spark, docs), create_df(spark, items, ITEMS_SCHEMA)
        ),
        expected,
    )


def test_handles_edge_cases_and_ignores_case_and_punctuation(spark):
    question = "Wie groß ist die Höhe, in Metern?"
    items = [
        (1, question),
        (1, question),
        (None, "one two"),
        (2, None),
        (3, "?!"),
        (4, make_edge_case_documents()[9][1][-300:]),
    ]
    rows = [
        *make_edge_case_documents(),
        (3, f"Quiz: {question.upper()}!!"),
        (None, question),
        (20, "one two three four five six"),
    ]
    docs_df = with_clashing_columns(create_df(spark, rows))
    expected = brute_force_overlaps(rows, items)
    assert {row[:2] for row in expected} >= {(3, 1), (None, 1), (5, None), (9, 4)}
    assert_same_rows(
        find_contamination(docs_df, create_df(spark, items, ITEMS_SCHEMA)), expected
    )
    clean_df = drop_contaminated(docs_df, create_df(spark, items, ITEMS_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row for row in rows if not brute_force_overlaps([row], items)],
    )


def test_handles_empty_tables(spark):
    docs, items = contaminated_corpus()
    assert drop_contaminated(
        create_df(spark, docs), create_df(spark, [], ITEMS_SCHEMA)
    ).count() == len(docs)
    assert (
        find_contamination(
            create_df(spark, []), create_df(spark, items, ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_brute_force(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = brute_force_overlaps(
        docs, read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    )
    assert expected
    assert_same_rows(queries.benchmark_leaks(spark, sample_dir), expected)
