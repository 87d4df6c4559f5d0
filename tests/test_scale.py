"""Tests for the physical plan properties that determine scalability: scans, shuffles, broadcasts and skew."""

import re

import pytest
from pyspark.sql import functions as F

from reelworks.operators.dedupe import dedupe
from reelworks.operators.joins import join_lookup
from reelworks.operators.sequences import add_row_numbers
from reelworks.plans import vocabulary
from reelworks.queries import files, preparation, quality, reports
from reelworks.sources.scratch import materialize
from reelworks.sources.tables import read_table, repartition_if_small
from tests.support import disable_coalescing_and_broadcast, get_executed_plan, settings


def create_skewed_df(spark, num_rows: int = 60_000):
    """Create a DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return spark.range(num_rows, numPartitions=6).select(
        "id", key.alias("key"), F.xxhash64("id").alias("noise")
    )


def get_max_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_executed_plan(df)))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (preparation.coerce_types, 0),
        (quality.range_violations, 0),
        (quality.column_profile, 1),
        (preparation.analysis_base, 1),
        (preparation.dedupe_keep_first, 1),
        (preparation.explode_lists, 1),
        (reports.most_rated, 1),
        (quality.approx_distinct_profile, 2),
        (quality.cleaning_audit, 2),
        (reports.analysis_overview, 2),
        (reports.genre_stats, 2),
        (reports.country_genre_stats, 2),
        (reports.catalog_cube, 2),
        (reports.director_stats, 2),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    spark, empty_dir, query, expected
):
    df = query(spark, empty_dir)
    assert get_executed_plan(df).count("FileScan") == 1
    assert count_shuffles(df) == expected
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_executed_plan(df))


def test_reports_prune_columns_and_use_top_k_sort(spark, empty_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(reports.genre_stats(spark, empty_dir))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert not re.search("summary|directors|original_title|collect_count", read_schema)
    assert "TakeOrderedAndProject" in plan


def test_partial_window_group_limit_runs_before_shuffle(spark, empty_dir):
    for df in (
        dedupe(create_skewed_df(spark), ["key"], ["id"]),
        reports.country_top_movies(spark, empty_dir),
    ):
        nodes = get_executed_plan(df).splitlines()
        shuffle_inputs = [
            nodes[i + 1]
            for i, node in enumerate(nodes)
            if "Exchange hashpartitioning" in node
        ]
        assert shuffle_inputs and all(
            "WindowGroupLimit" in node and "Partial" in node for node in shuffle_inputs
        )


def test_row_numbering_distributes_hot_key_across_partitions(spark):
    with disable_coalescing_and_broadcast(spark):
        numbered_df = add_row_numbers(create_skewed_df(spark), ["noise", "id"], ["key"])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        assert get_max_partition_fraction(numbered_df.where("key = 0")) < 0.6
    assert "Window" not in get_executed_plan(numbered_df)


def test_uses_aqe_skew_join_when_lookup_is_too_large_to_broadcast(spark):
    skewed_df = create_skewed_df(spark)
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with disable_coalescing_and_broadcast(spark), settings(spark, skew_join_conf):
        joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_executed_plan(joined_df)


def test_materialized_lookup_is_broadcast_based_on_actual_size(spark):
    skewed_df = create_skewed_df(spark)
    lookup_df = materialize(skewed_df.groupBy("key").count())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        assert count_shuffles(join_lookup(skewed_df, lookup_df, ["key"])) == 0
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in get_executed_plan(
            join_lookup(skewed_df, lookup_df, ["key"])
        )


def test_exact_medians_scan_columns_once(spark, odd_dir):
    df = preparation.fill_statistics(spark, odd_dir)
    df.collect()
    assert "ReusedExchange" in get_executed_plan(df)


def test_mean_and_medians_scan_disjoint_columns(spark, odd_dir):
    schemas = set(
        re.findall(
            r"ReadSchema: struct<(.*)>",
            get_executed_plan(preparation.fill_statistics(spark, odd_dir)),
        )
    )
    columns = [
        field.partition(":")[0] for schema in schemas for field in schema.split(",")
    ]
    assert sorted(columns) == ["collect_count", "rating_count", "rating_score"]


def test_large_csv_records_are_repartitioned_and_parsed_once(spark, odd_dir):
    with disable_coalescing_and_broadcast(spark):
        records_df = files.csv_scan(spark, odd_dir)
        assert get_max_partition_fraction(records_df) < 0.25
        base_plan = get_executed_plan(records_df)
        filtered_plan = get_executed_plan(records_df.where("title > year"))
        assert filtered_plan.count("regexp_extract_all") == base_plan.count(
            "regexp_extract_all"
        )


def test_only_small_input_is_repartitioned_for_parallelism(spark, sample_dir):
    def get_top_words():
        return vocabulary.top_words_by_language(
            repartition_if_small(read_table(spark, sample_dir, "documents"))
        )

    assert (
        count_shuffles(get_top_words()),
        count_shuffles(files.csv_scan(spark, sample_dir)),
    ) == (3, 1)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
        assert (
            count_shuffles(get_top_words()),
            count_shuffles(files.csv_scan(spark, sample_dir)),
        ) == (2, 0)
