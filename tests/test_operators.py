"""Tests for the generic operators on small DataFrames, with hand-computed or brute-force expected results."""

import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelworks.operators import (
    aggregates,
    cleaning,
    dedupe,
    graphs,
    linear,
    profiling,
    quantiles,
    ranking,
    sequences,
)
from reelworks.operators.joins import join_lookup, semi_join, anti_join
from tests.support import (
    assert_same_rows,
    disable_coalescing_and_broadcast,
    collect_plan_metrics,
    get_executed_plan,
    collect_rows,
)

NAN = float("nan")


def test_nan_is_treated_as_missing_and_excluded_from_imputed_mean(spark):
    scores_df = spark.createDataFrame([(1.0,), (NAN,), (None,), (3.0,)], "score DOUBLE")
    assert collect_rows(profiling.column_profile(scores_df)) == [
        ("score", "double", 4, 2, 50.0)
    ]
    assert_same_rows(
        cleaning.drop_incomplete_rows(scores_df, ["score"]), [(1.0,), (3.0,)]
    )
    assert_same_rows(
        cleaning.impute(scores_df, mean=["score"]), [(1.0,), (2.0,), (2.0,), (3.0,)]
    )


@pytest.mark.parametrize("relative_error", [0.0, 0.01])
def test_fill_values_use_lower_median_and_zero_for_all_null_columns(
    spark, relative_error
):
    df = spark.createDataFrame(
        [(n, None, None) for n in (4, 1, 3, 2)], "n INT, nothing INT, no_score DOUBLE"
    )
    fill_values = cleaning.compute_fill_values(
        df, ["no_score"], ["n", "nothing"], relative_error
    )
    assert fill_values == {"no_score": 0.0, "n": 2, "nothing": 0}


def test_impute_uses_statistics_from_reference_df(spark):
    reference_df, target_df = [
        spark.createDataFrame(rows, "n INT")
        for rows in ([(1,), (7,), (9,)], [(None,), (0,)])
    ]
    assert_same_rows(
        cleaning.impute(target_df, median=["n"], stats_from=reference_df), [(7,), (0,)]
    )


def test_exact_medians_across_page_boundaries(spark):
    rng = random.Random(3)
    boundary_values = [-(2**31), -65537, -65536, -1, 0, 65535, 65536, 2**31 - 1]
    choices = [*boundary_values, None, *rng.sample(range(-(2**20), 2**20), 4)]
    columns = {f"c{n}": rng.choices(choices, k=21) for n in range(12)}
    df = spark.createDataFrame(
        list(zip(*columns.values(), strict=True)),
        ", ".join(f"{name} INT" for name in columns),
    )
    expected = tuple(
        statistics.median_low(v for v in values if v is not None)
        for values in columns.values()
    )
    with disable_coalescing_and_broadcast(spark):
        assert collect_rows(quantiles.exact_medians(df, df.columns)) == [expected]


def test_profiling_handles_special_column_names_and_empty_or_single_row_input(spark):
    df = spark.createDataFrame([(2147483647, None)], "`a.b` INT, `c``d` DOUBLE")
    assert collect_rows(profiling.column_profile(df)) == [
        ("a.b", "int", 1, 0, 0.0),
        ("c`d", "double", 1, 1, 100.0),
    ]
    assert collect_rows(profiling.column_profile(df.limit(0))) == [
        ("a.b", "int", 0, 0, None),
        ("c`d", "double", 0, 0, None),
    ]
    assert collect_rows(profiling.numeric_summary(df, df.columns)) == [
        ("a.b", 1, 2147483647.0, None, 2147483647.0, 2147483647.0),
        ("c`d", 0, None, None, None, None),
    ]


def test_dedupe_keeps_whole_rows(spark):
    rows = [(1, 2, "late"), (1, 1, None), (None, 4, "b"), (None, 3, "a")]
    df = spark.createDataFrame(rows, "id INT, seen INT, note STRING")
    assert_same_rows(
        dedupe.dedupe(df, ["id"], ["seen"]), [(1, 1, None), (None, 3, "a")]
    )
    assert_same_rows(
        dedupe.dedupe_and_count(df, ["id"], ["seen"]),
        [(1, 1, None, 2), (None, 3, "a", 2)],
    )
    deduped_rows = collect_rows(dedupe.dedupe(df, ["id"]))
    assert (
        len(deduped_rows) == 2
        and set(deduped_rows) < set(rows)
        and {row[0] for row in deduped_rows} == {1, None}
    )


def test_find_conflicts_compares_long_strings_in_full(spark):
    long_text = "x" * 500
    rows = [
        (1, long_text + "a", NAN),
        (1, long_text + "b", NAN),
        (2, long_text, None),
        (2, long_text, 0.0),
    ]
    rows += [(3, None, 0.0), (3, None, -0.0), (4, "alone", 1.0)]
    df = spark.createDataFrame(rows, "id INT, text STRING, score DOUBLE")
    conflicts_df = dedupe.find_conflicts(df, ["id"], ["text", "score"])
    assert_same_rows(
        conflicts_df, [(1, 2, 2, "text"), (2, 2, 2, "score"), (3, 2, 1, "")]
    )


def test_group_stats_min_count_is_inclusive(spark):
    df = spark.createDataFrame(
        [("a", 1.0)] * 19 + [("b", 2.0)] * 19 + [("b", None)],
        "key STRING, score DOUBLE",
    )
    assert collect_rows(
        aggregates.group_stats(df, ["key"], {"mean": "score"}, min_count=20)
    ) == [("b", 20, 2.0)]


def test_tied_rows_get_distinct_ranks(spark):
    df = spark.createDataFrame([("a", 1)] * 4 + [("b", 2)], "key STRING, score INT")
    assert_same_rows(
        ranking.top_per_group(df, ["key"], ["score"], 2),
        [("a", 1, 1), ("a", 1, 2), ("b", 2, 1)],
    )
    assert collect_rows(ranking.top_k(df, [F.desc("score")], 2, "rank")) == [
        ("b", 2, 1),
        ("a", 1, 2),
    ]


def test_joins_are_null_safe(spark):
    df = spark.createDataFrame([(None, 1), ("", 2), ("a", 3)], "key STRING, n INT")
    lookup_df = spark.createDataFrame(
        [(None, "none"), ("a", "ay")], "key STRING, name STRING"
    )
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], "left"),
        [(None, 1, "none"), ("", 2, None), ("a", 3, "ay")],
    )
    assert_same_rows(semi_join(df, lookup_df, ["key"]), [(None, 1), ("a", 3)])
    assert_same_rows(anti_join(df, lookup_df, ["key"]), [("", 2)])


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_numbers_and_running_totals_continue_across_partitions(spark, keys):
    rng = random.Random(5)
    rows = [
        (rng.choice(["hot", "hot", None, f"k{n % 40}"]), rng.randrange(3), n)
        for n in range(900)
    ]
    counts = Counter()
    totals = Counter()
    expected = []
    for key, amount, n in sorted(rows, key=lambda row: (-row[1], row[2])):
        group = key if keys else ()
        counts[group] += 1
        totals[group] += amount
        expected.append((key, amount, n, counts[group], totals[group]))

    df = spark.createDataFrame(rows, "key STRING, amount INT, n INT")
    order_by = [F.desc("amount"), "n"]
    with disable_coalescing_and_broadcast(spark):
        numbered_df = sequences.add_row_numbers(df, order_by, keys)
        assert_same_rows(
            sequences.running_total(numbered_df, "amount", order_by, keys), expected
        )


def test_label_runs_starts_new_run_after_gap(spark):
    positions_df = spark.createDataFrame(
        [(n,) for n in (1, 2, 3, 5, 7, 8)], "place INT"
    )
    with disable_coalescing_and_broadcast(spark):
        runs_df = (
            sequences.label_runs(positions_df, "place")
            .groupBy("run")
            .agg(F.min("place"), F.max("place"))
            .drop("run")
        )
        assert_same_rows(runs_df, [(1, 3), (5, 5), (7, 8)])


def test_rank_correlation_is_null_for_constant_column(spark):
    rows = [
        row
        for n in range(9)
        for row in (("up", n, n * n), ("flat", 1, n), ("down", n, -n))
    ]
    with disable_coalescing_and_broadcast(spark):
        result_df = aggregates.rank_correlation(
            spark.createDataFrame(rows, "key STRING, a INT, b INT"), ["key"], "a", "b"
        )
        assert_same_rows(
            result_df, [("up", 9, 1.0), ("flat", 9, None), ("down", 9, -1.0)]
        )


def test_connected_components_on_long_chain_star_and_ring(spark):
    chain = [(n, n + 1) for n in range(1500)]
    star = [(-1, -n) for n in range(2, 500)]
    ring = [(5000 + n, 5000 + (n + 1) % 5) for n in range(5)]
    edges_df = spark.createDataFrame(
        chain + star + ring * 2 + [(9000, 9000)], "a INT, b INT"
    )
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(graphs.connected_components(edges_df)):
        nodes_by_component[component].add(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    expected = [
        {node for edge in subgraph for node in edge} for subgraph in (ring, star, chain)
    ]
    assert sorted(nodes_by_component.values(), key=len) == expected


def test_page_rank_on_disconnected_bipartite_graph(spark):
    edges_df = spark.createDataFrame(
        [("hub", "x", 1), ("hub", "y", 1), ("p", "q", 1000)], ["a", "b", "weight"]
    )
    hub_rank = 0.03 * (1 + 2 * 0.85) / (1 - 0.85**2)
    expected = [
        ("hub", 2, hub_rank),
        ("x", 1, (0.6 - hub_rank) / 2),
        ("y", 1, (0.6 - hub_rank) / 2),
        ("p", 1, 0.2),
        ("q", 1, 0.2),
    ]
    assert_same_rows(graphs.page_rank(edges_df), expected, tolerance=1e-4)


@pytest.fixture
def small_system(spark):
    unknowns_df = spark.createDataFrame(
        [(0, 4, 1.0), (1, 3, -2.0), (2, 5, 0.5)], "id INT, diagonal INT, target DOUBLE"
    )
    return unknowns_df, spark.createDataFrame(
        [(0, 1, 1), (1, 2, -2)], "a INT, b INT, value INT"
    )


def test_solver_matches_numpy_when_system_is_too_large_to_broadcast(
    spark, small_system, monkeypatch
):
    monkeypatch.setattr(linear, "MAX_BROADCAST_UNKNOWNS", 0)
    expected = np.linalg.solve([[4, 1, 0], [1, 3, -2], [0, -2, 5]], [1, -2, 0.5])
    with disable_coalescing_and_broadcast(spark):
        solution_df = linear.solve(*small_system, tolerance=1e-6).select("id", "x")
        assert_same_rows(
            solution_df, list(enumerate(expected.tolist())), tolerance=1e-5
        )


def test_solver_broadcasts_only_high_degree_unknowns_of_large_system(
    spark, monkeypatch
):
    # A chain in which every unknown is also coupled to unknown 0. The targets are chosen so that x = id % 7.
    ids = np.arange(25_000)
    a = np.append(ids[1:], ids[2:])
    b = np.append(0 * ids[1:], ids[1:-1])
    x = ids % 7
    diagonal = np.where(ids == 0, 100_000, 100)
    target = (
        diagonal * x + np.bincount(a, x[b], len(ids)) + np.bincount(b, x[a], len(ids))
    )
    unknowns_df = spark.createDataFrame(
        pa.table({"id": ids, "diagonal": diagonal, "target": target})
    )
    couplings_df = spark.createDataFrame(pa.table({"a": a, "b": b})).withColumn(
        "value", F.lit(1)
    )
    broadcast_sizes = []

    def record_broadcasts_and_checkpoint(state_df):
        broadcast_sizes.extend(
            node["numOutputRows"]
            for node in collect_plan_metrics(state_df, "BroadcastExchange")
        )
        return state_df.checkpoint()

    monkeypatch.setattr(linear, "cut_lineage", record_broadcasts_and_checkpoint)
    solution = (
        linear.solve(unknowns_df, couplings_df, tolerance=1e-2).orderBy("id").toArrow()
    )
    assert solution["x"].to_numpy() == pytest.approx(x, abs=2e-4)
    assert 0 < max(broadcast_sizes) <= 10_000


def test_solver_iterations_avoid_shuffles_for_small_system(
    spark, small_system, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        linear,
        "cut_lineage",
        lambda df: plans.append(get_executed_plan(df)) or df.checkpoint(),
    )
    monkeypatch.setattr(linear, "_ENTRIES_PER_TASK", 3)
    expected = np.linalg.solve([[4, 1, 0], [1, 3, -2], [0, -2, 5]], [1, -2, 0.5])
    solution_df = linear.solve(*small_system, tolerance=1e-6).select("id", "x")
    assert_same_rows(solution_df, list(enumerate(expected.tolist())), tolerance=1e-5)
    # Skip the first iteration, which is planned before the matrix is partitioned.
    assert plans[1:] and not any("ENSURE_REQUIREMENTS" in plan for plan in plans[1:])


@pytest.mark.parametrize("rows", [0, 2, 1000])
def test_preview_returns_total_count_and_top_rows_across_partitions(spark, rows):
    df = spark.range(rows, numPartitions=7).select(
        (F.col("id") * 37 % 1000).alias("key"), F.col("id").alias("row")
    )
    expected = [
        (*row, rows) for row in sorted((i * 37 % 1000, i) for i in range(rows))[:5]
    ]
    assert [
        tuple(row)
        for row in ranking.preview_and_count(df, 5, ["key"], "total").collect()
    ] == expected


def test_solver_raises_when_not_converged(small_system):
    with pytest.raises(linear.NotConvergedError):
        linear.solve(*small_system, tolerance=1e-6, max_steps=1)
