"""Tests for lookup correctness and data skipping in key-sorted tables, and for the seen-ID bitmap built on them."""

import random

import pytest
from pyspark.sql import functions as F

from reelworks.sources import sorted_tables, stored
from reelworks.sources.sorted_tables import SortedTable
from reelworks.sources.stored import StoredTable
from reelworks.streaming.seen_ids import SeenIds
from tests.support import (
    assert_same_rows,
    disable_coalescing_and_broadcast,
    collect_scan_metrics,
)


def keys(spark, values, data_type: str = "INT"):
    return spark.createDataFrame(
        [(value,) for value in values], f"key {data_type}"
    ).coalesce(2)


@pytest.mark.parametrize(("kind", "bits"), [("INT", 31), ("BIGINT", 63)])
def test_lookup_returns_latest_rows_after_upserts_and_compaction(
    spark, tmp_path, monkeypatch, kind, bits
):
    monkeypatch.setattr(stored, "MAX_FOLDERS", 3)
    rng, expected = random.Random(0), {}
    range_starts = [-(2**bits), -60, 2**22 - 60, 2**bits - 120]
    candidate_keys = [start + offset for start in range_starts for offset in range(120)]
    table = SortedTable(spark, str(tmp_path))
    table.create_if_absent(
        keys(spark, [], kind).withColumn("step", F.lit(0)).schema, ["key"]
    )
    assert table.look_up(keys(spark, candidate_keys, kind)).collect() == []
    for step in range(5):
        upserted_keys = rng.sample(candidate_keys, 150)
        table.add(keys(spark, upserted_keys, kind).withColumn("step", F.lit(step)))
        expected |= dict.fromkeys(upserted_keys, step)
    for lookup_keys in (
        [],
        [None, 10**6],
        [*expected][:1] * 2,
        rng.sample(candidate_keys, 200),
    ):
        result_df = table.look_up(keys(spark, lookup_keys, kind))
        assert_same_rows(
            result_df, [row for row in expected.items() if row[0] in lookup_keys]
        )
    assert_same_rows(StoredTable(spark, str(tmp_path)).read(), list(expected.items()))


def test_small_lookup_prunes_files_and_pages_and_large_lookup_returns_all_matches(
    spark, tmp_path
):
    df = spark.range(400_000).select((F.col("id") * 200).cast("int").alias("key"))
    table = SortedTable(spark, str(tmp_path))
    table.replace(df, ["key"])
    assert len(list(tmp_path.glob("data/*/id_range=*"))) == 20
    result_df = table.look_up(keys(spark, [400, 3_000_000, 77_000_000, 77_000_001]))
    scan_metrics = collect_scan_metrics(result_df)
    assert (
        result_df.count() == 3 and scan_metrics.files <= 4 and scan_metrics.rows <= 8000
    )
    assert (
        table.look_up(df.where("key % 1400 = 0")).count()
        == 57_143
        > sorted_tables._MAX_KEY_RANGES
    )


def test_seen_ids_deduplicates_within_and_across_batches(spark, tmp_path):
    rng, known_ids = random.Random(1), set()
    candidate_ids = [
        *range(-130, 130),
        -(2**63),
        2**63 - 1,
        *(rng.getrandbits(63) for _ in range(40)),
    ]
    for _ in range(3):
        incoming_ids = rng.choices(candidate_ids, k=300) + [63] * 150
        with disable_coalescing_and_broadcast(spark):
            seen = SeenIds(spark, str(tmp_path))
            unseen = seen.new_in(
                keys(spark, [*incoming_ids, None], "BIGINT").withColumn(
                    "word", F.lit("kept")
                ),
                "key",
            )
            assert unseen.count() == len(set(incoming_ids) - known_ids)
            assert_same_rows(
                unseen.rows(), [(key, "kept") for key in set(incoming_ids) - known_ids]
            )
        seen.remember(unseen)
        known_ids |= set(incoming_ids)


@pytest.mark.parametrize(
    ("ids", "bytes_per_id"),
    [("id", 0.2), ("xxhash64(id)", 10)],
    ids=["dense", "scattered"],
)
def test_bitmap_storage_per_id_is_bounded(spark, tmp_path, ids, bytes_per_id):
    seen = SeenIds(spark, str(tmp_path))
    seen.remember(seen.new_in(spark.range(300_000).selectExpr(f"{ids} AS key"), "key"))
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < bytes_per_id * 300_000
    )
