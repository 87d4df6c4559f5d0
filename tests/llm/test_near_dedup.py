"""Tests for the Jaccard join against a brute-force all-pairs comparison in Python."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from reelworks.llm import frames, queries, set_blocks, set_join
from reelworks.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    create_df,
    generate_words,
    nulls_last,
    make_edge_case_documents,
    read_sample_rows,
    get_shingles,
    with_clashing_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    disable_coalescing_and_broadcast,
    collect_rows,
    run_duckdb,
)


def generate_near_duplicates(
    seed: int, sizes=(5, 9, 14, 20, 40, 120), members: int = 12
) -> list[tuple]:
    """Generate texts through successive single edits, so similarities fall on both sides of any threshold."""
    rng, texts = random.Random(seed), []
    for size in sizes:
        variants = [generate_words(rng, size)]
        for _ in range(members):
            words = list(rng.choice(variants))
            position = rng.choice([0, len(words), rng.randrange(len(words))])
            words[position : position + rng.randrange(2)] = generate_words(
                rng, rng.randrange(3), 5
            )
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def brute_force_clusters(rows, config: SimilarityConfig):
    """Return each row's shingle set, the Jaccard similarity of each matching pair, and each row's group."""
    sets = [get_shingles(split_words(text), config.width) for _, text in rows]
    edges = {}
    groups = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(sets[i] & sets[j])
        if overlap and (
            jaccard := Fraction(overlap, len(sets[i] | sets[j]))
        ) >= Fraction(str(config.threshold)):
            edges[i, j] = float(jaccard)
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    return sets, edges, groups


def expected_groups(rows, config: SimilarityConfig) -> list[tuple]:
    sets, _, groups = brute_force_clusters(rows, config)
    group_ids = [
        min((rows[member][0] for member in group), key=nulls_last) for group in groups
    ]
    return [
        (doc_id, len(shingles), group_id)
        for (doc_id, _), shingles, group_id in zip(rows, sets, group_ids, strict=True)
    ]


@pytest.mark.parametrize(
    "boundary", [0, 17, 10**6], ids=["all_large", "mixed", "all_small"]
)
def test_join_matches_brute_force_for_any_size_boundary(spark, boundary):
    rows = generate_near_duplicates(boundary)
    config = SimilarityConfig(2, 0.7, boundary)
    sets, edges, _ = brute_force_clusters(rows, config)
    set_ids = [rows[sets.index(shingles)][0] for shingles in sets]
    expected = {
        (*sorted([set_ids[i], set_ids[j]]), jaccard)
        for (i, j), jaccard in edges.items()
        if jaccard < 1
    }
    members_df, edges_df = jaccard_join(create_df(spark, rows), config)
    assert len(expected) > 100
    assert_same_rows(edges_df, list(expected))
    assert_same_rows(
        members_df,
        [
            (row[0], len(shingles), set_id)
            for row, shingles, set_id in zip(rows, sets, set_ids, strict=True)
        ],
    )


def test_groups_edge_cases_and_long_chain_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 0)
    chain = [
        (1000 - i, " ".join(f"c{n}" for n in range(2 * i, 2 * i + 30)))
        for i in range(40)
    ]
    # A shingle overlap of 17/20 is exactly at the threshold; 17/21 is below it.
    threshold_rows = [
        (2000 + n, " ".join(f"{prefix}{i}" for i in range(n)))
        for prefix, n in [("e", 20), ("e", 23), ("f", 24)]
    ]
    rows = (
        make_edge_case_documents()
        + generate_near_duplicates(1)
        + chain
        + threshold_rows
        + [(2100, threshold_rows[2][1][:69])]
    )
    config = SimilarityConfig(4, 0.85)
    with disable_coalescing_and_broadcast(spark):
        actual_df = find_near_duplicate_groups(
            with_clashing_columns(create_df(spark, rows)), config
        )
    assert_same_rows(actual_df, expected_groups(rows, config))


def test_groups_are_exact_when_candidates_span_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(set_blocks, "BLOCK_WEIGHT", 12_000)
    rows = generate_near_duplicates(2, sizes=(30, 60), members=90)
    config = SimilarityConfig(3, 0.85)
    expected = expected_groups(rows, config)
    assert len({group for *_, group in expected}) > 10
    assert_same_rows(
        find_near_duplicate_groups(create_df(spark, rows), config), expected
    )


def test_large_near_duplicate_group_produces_linear_edge_count(spark, monkeypatch):
    monkeypatch.setattr(set_blocks, "BLOCK_WEIGHT", 20_000)
    sets_df = spark.range(600).selectExpr(
        "id AS set_id", "41L AS size", "sequence(1L, 40L) AS shingles"
    )
    members_df = sets_df.select(
        "set_id", set_blocks.set_weight(sets_df.shingles).alias("weight")
    ).selectExpr("0L AS crowd", "*")
    edges = set_blocks.find_spanning_edges(
        members_df, sets_df, Fraction(4, 5)
    ).collect()
    assert len({edge.a for edge in edges}) == 1 and len(edges) == 600


def test_size_boundary_increases_with_scan_cost(spark):
    def choose_boundary(scan_cost: int) -> int:
        rows = [(size, size // 5, scan_cost) for size in (8, 64, 512)]
        return set_join.choose_size_boundary(
            create_df(spark, rows, "size long, spare long, scan long")
        )

    assert [
        choose_boundary(scan_cost) for scan_cost in (2, 1000, 100_000, 10**8)
    ] == [0, 8, 64, 512]


def test_keeps_one_row_per_group(spark):
    rows = make_edge_case_documents() + generate_near_duplicates(3)
    groups = {
        frozenset(group) for group in brute_force_clusters(rows, SimilarityConfig())[2]
    }
    expected = [
        (min((rows[member][0] for member in group), key=nulls_last), *CLASHING_COLUMNS)
        for group in groups
    ]
    assert_same_rows(
        drop_near_duplicates(with_clashing_columns(create_df(spark, rows))).drop(
            "text"
        ),
        expected,
    )


def test_handles_empty_input_and_rejects_low_thresholds(spark):
    assert collect_rows(drop_near_duplicates(create_df(spark, []))) == []
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0.5)


def test_query_matches_brute_force_and_reference_sql(spark, sample_dir):
    expected = expected_groups(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"),
        SimilarityConfig(4, 0.85),
    )
    actual_df = queries.jaccard_components(spark, sample_dir)
    assert_same_rows(actual_df, expected)
    assert_same_rows(
        actual_df, run_duckdb(sample_dir, queries.expected_sql("jaccard_components"))
    )
