"""Tests for exact deduplication against Python and DuckDB reference implementations."""

import hashlib
import re
from collections import defaultdict

import pytest

from reelworks.llm import frames, queries
from reelworks.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
    text_digest,
)
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    create_df,
    nulls_last,
    make_edge_case_documents,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    disable_coalescing_and_broadcast,
    collect_plan_metrics,
    get_executed_plan,
    run_duckdb,
)

# One hot key covers a third of the rows, and its lowest ID appears twice. The rest are small groups and unique texts.
SKEWED_ROWS = [(100, "hot text"), *[(100 + i, "hot\n text") for i in range(300)]]
SKEWED_ROWS += [(1000 + i, f"t{i % 450}") for i in range(600)]


def group_duplicates(rows) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: nulls_last(row[0])):
        groups[
            hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "").encode()
            ).hexdigest()
        ].append(row)
    return groups


@pytest.mark.parametrize("capacity", [8, 10_000])
def test_keeps_one_row_per_text_regardless_of_frequency(spark, capacity):
    groups = group_duplicates(make_edge_case_documents() + SKEWED_ROWS)
    expected = [
        (doc_id, group[0][0], len(group), index == 0, digest)
        for digest, group in groups.items()
        for index, (doc_id, _) in enumerate(group)
    ]
    docs_df = with_clashing_columns(
        create_df(spark, make_edge_case_documents() + SKEWED_ROWS)
    )
    with disable_coalescing_and_broadcast(spark):
        assert_same_rows(mark_exact_duplicates(docs_df, capacity), expected)
        deduped_df = drop_exact_duplicates(docs_df, capacity)
        assert deduped_df.columns == docs_df.columns
        assert_same_rows(
            deduped_df.drop("text"),
            [(group[0][0], *CLASHING_COLUMNS) for group in groups.values()],
        )


def test_small_sketch_finds_heavy_hitter_with_exact_count(spark):
    digests_df = (
        create_df(spark, SKEWED_ROWS)
        .select("doc_id", text_digest().alias("text_sha256"))
        .selectExpr("*", "0L AS row_id")
    )
    heavy_hitters = find_heavy_hitters(digests_df, 32).collect()
    assert len(heavy_hitters) <= 32
    assert (301, 100) in [(row.group_size, row.winner.doc_id) for row in heavy_hitters]


def test_drops_hot_key_duplicates_before_shuffle_without_python_udfs(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 0)
    with disable_coalescing_and_broadcast(spark):
        deduped_df = drop_exact_duplicates(
            create_df(spark, SKEWED_ROWS[1:]), capacity=32
        )
        assert (
            max(
                exchange["shuffleRecordsWritten"]
                for exchange in collect_plan_metrics(deduped_df, "Exchange")
            )
            <= 601
        )
    assert deduped_df.count() == 451 and not re.search(
        "Python|Arrow|Pandas", get_executed_plan(deduped_df)
    )


def test_does_not_shuffle_text_when_duplicates_fit_in_broadcast(spark):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        drop_exact_duplicates(create_df(spark, SKEWED_ROWS[1:]), capacity=32)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_exact_duplicates(create_df(spark, [])).collect()
        == drop_exact_duplicates(create_df(spark, [])).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    reference_sql = queries.expected_sql("exact_copies")
    assert_same_rows(
        queries.exact_copies(spark, sample_dir), run_duckdb(sample_dir, reference_sql)
    )
