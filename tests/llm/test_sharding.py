"""Tests that the external shuffle produces a complete, deterministic, well-mixed permutation in balanced shards."""

import math
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from reelworks.llm import queries
from reelworks.llm.sharding import shuffle_into_shards
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, disable_coalescing_and_broadcast

SIMPLE_ROWS = [(i, f"text {i}") for i in range(2000)]


def assert_balanced_and_contiguous(rows, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def collect_ordered_ids(shuffled_df) -> list[int]:
    return [row.doc_id for row in shuffled_df.orderBy("shard", "slot").collect()]


def spark_hash(*values) -> int:
    """Compute Spark's ``xxhash64`` for booleans, longs, strings and nulls."""
    state = 42
    for value in (value for value in values if value is not None):
        data = (
            value.encode()
            if isinstance(value, str)
            else struct.pack("<i" if type(value) is bool else "<q", value)
        )
        state = xxhash.xxh64_intdigest(data, state)
    return (state + 2**63) % 2**64 - 2**63


def reference_shuffle(rows: list[tuple], seed: int, bucket_bytes: int) -> list[tuple]:
    buckets = [
        []
        for _ in range(
            math.ceil(
                sum(len((text or "").encode()) + 16 for _, text in rows) / bucket_bytes
            )
        )
    ]
    for (doc_id, text), count in Counter(rows).items():
        for salt in range(count):
            shuffle_key = spark_hash(
                spark_hash(seed, doc_id is None, doc_id, text is None, text), salt
            )
            buckets[shuffle_key % len(buckets)].append((shuffle_key, (doc_id, text)))
    for bucket_id, bucket in enumerate(buckets):
        bucket.sort()
        rng = np.random.default_rng([seed, bucket_id])
        for i in range(len(bucket) - 1, 0, -1):
            j = i + 1
            while j > i:
                j = int(rng.integers(2**32, dtype=np.uint32)) % 2 ** i.bit_length()
            bucket[j], bucket[i] = bucket[i], bucket[j]
    return [row for bucket in buckets for _, row in bucket]


@pytest.mark.parametrize("partitions", [2, 3])
def test_order_with_many_duplicates_matches_reference_for_any_partitioning(
    spark, partitions
):
    rows = [
        *SIMPLE_ROWS,
        *[(None, "same")] * 1000,
        *SIMPLE_ROWS[:5],
        (7, None),
        (None, None),
    ]
    with disable_coalescing_and_broadcast(spark):
        shuffled_df = shuffle_into_shards(
            create_df(spark, rows).repartition(partitions), 10, 3, bucket_bytes=2000
        )
    actual_df = shuffled_df.orderBy("shard", "slot").select("doc_id", "text")
    assert_same_rows(actual_df, reference_shuffle(rows, 3, 2000), ordered=True)


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_writes_each_row_once_with_all_columns(spark, shards):
    extra_columns = "array(1) AS bucket", "map(1, 2) AS copy", "'old' AS shard"
    docs = with_clashing_columns(
        create_df(spark, make_edge_case_documents())
    ).selectExpr("*", *extra_columns)
    shuffled_df = shuffle_into_shards(docs, shards, bucket_bytes=50_000)
    assert_balanced_and_contiguous(shuffled_df.collect(), shards)
    assert_same_rows(shuffled_df.drop("shard", "slot"), docs.drop("shard"))


def test_order_depends_on_seed_but_not_partitioning(spark, tmp_path):
    order = collect_ordered_ids(
        shuffle_into_shards(
            create_df(spark, SIMPLE_ROWS),
            4,
            1,
            str(tmp_path / "out"),
            bucket_bytes=2000,
        )
    )
    with disable_coalescing_and_broadcast(spark):
        assert (
            collect_ordered_ids(
                shuffle_into_shards(
                    create_df(spark, SIMPLE_ROWS[::-1], partitions=5),
                    4,
                    1,
                    bucket_bytes=2000,
                )
            )
            == order
        )
    other_order = collect_ordered_ids(
        shuffle_into_shards(create_df(spark, SIMPLE_ROWS), 4, -2, bucket_bytes=2000)
    )
    assert sorted(order) == sorted(other_order) == list(range(2000))
    assert (
        np.abs(np.corrcoef([order, other_order, range(2000)]) - np.eye(3)).max() < 0.1
    )
    assert 0.45 < np.mean(np.diff(order) > 0) < 0.55
    for file in (tmp_path / "out").glob("shard=*/*.parquet"):
        assert (np.diff(pq.read_table(file)["slot"]) > 0).all()


def test_duplicate_rows_do_not_cause_bucket_skew(spark):
    rows = shuffle_into_shards(
        create_df(spark, SIMPLE_ROWS + [(None, "same")] * 1000), 10, bucket_bytes=2000
    ).collect()
    assert_balanced_and_contiguous(rows, 10)
    duplicates_per_shard = Counter(row.shard for row in rows if row.doc_id is None)
    assert (
        duplicates_per_shard.total() == 1000
        and max(duplicates_per_shard.values()) < 150
    )


def test_empty_input_produces_no_shards(spark):
    assert shuffle_into_shards(create_df(spark, []), 3).collect() == []


def test_query_reports_shard_file_contents(spark, sample_dir):
    actual_df = queries.shuffled_shards(spark, sample_dir)
    assert_balanced_and_contiguous(actual_df.collect(), 40)
    texts = [
        (i, text.encode())
        for i, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        actual_df.drop("shard", "slot"),
        [(i, len(t) + 16, zlib.crc32(t), "rows", None) for i, t in texts],
    )
