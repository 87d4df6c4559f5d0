"""A uniform, deterministic two-pass shuffle of a table of any size into shards.

The first pass partitions the rows by a seeded hash into buckets that fit in memory. The second applies
a Fisher-Yates shuffle to each bucket and writes it. Concatenated, the buckets form a uniform
permutation of the table (Sanders, 1998), which is split evenly into shards.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from reelworks.functions.columns import row_hash
from reelworks.llm.frames import broadcast_if_small, store, text_or_empty, row_struct
from reelworks.operators.sequences import running_total
from reelworks.sources.scratch import new_scratch_path, scratch_scope

DEFAULT_BUCKET_BYTES = 16 * 1024**2

_ROW_OVERHEAD_BYTES = 16


def record_size() -> Column:
    """Return the UTF-8 byte length of the ``text`` column plus a fixed per-row overhead."""
    return F.octet_length(text_or_empty()).cast("long") + _ROW_OVERHEAD_BYTES


def shuffle_into_shards(
    docs: DataFrame,
    shards: int,
    seed: int = 0,
    path: str | None = None,
    bucket_bytes: int = DEFAULT_BUCKET_BYTES,
) -> DataFrame:
    """Shuffle all rows, write them to a new ``path`` partitioned by ``shard``, and return the written data.

    Shard row counts differ by at most one, and ``slot`` is the zero-based row index within a shard. These
    two columns replace any of the same name; all others are preserved. The order depends on the rows, the
    seed and ``bucket_bytes``, not on how the input is partitioned.

    A row's shuffle key is a hash of the seed, all its columns, and its index among its duplicates, so
    duplicate rows and null ids or texts do not cause skew. A very long text adds its full size to a
    single bucket. Empty input produces no shards.
    """
    if shards < 1:
        raise ValueError(f"shards must be positive, not {shards}")
    path = path or new_scratch_path(docs.sparkSession, "shards")
    payload = docs.drop("shard", "slot")
    rows = payload.select(
        row_struct(payload),
        row_hash(payload, seed).alias("hash"),
        record_size().alias("size"),
    )
    with scratch_scope(docs.sparkSession):
        rows, sizes = _number_duplicates(rows, bucket_bytes)
        total_rows, total_bytes = sizes.agg(F.count("size"), F.sum("size")).first()
        shuffle_key = F.xxhash64("hash", "copy").alias("draw")
        bucket = (
            F.pmod(shuffle_key, F.lit(math.ceil((total_bytes or 1) / bucket_bytes)))
            .cast("long")
            .alias("bucket")
        )
        bucket_counts = store(sizes.groupBy(bucket).agg(F.count("size").alias("rows")))
        bucket_ends = store(
            running_total(bucket_counts, "rows", ["bucket"], name="end").select(
                "bucket", "end"
            )
        )

        def shuffle_bucket(
            key: tuple, bucket_rows: pa.Table, bounds: pa.Table
        ) -> pa.Table:
            # Arrival order is nondeterministic, so sort first. NumPy's shuffle is Fisher-Yates.
            order = pc.sort_indices(bucket_rows["draw"]).to_numpy().copy()
            np.random.default_rng([seed % 2**64, key[0].as_py()]).shuffle(order)
            end = bounds["end"][0].as_py()
            shard, slot = _assign_shard_slots(
                np.arange(end - len(order), end), total_rows, shards
            )
            return pa.table(
                {"row": bucket_rows["row"].take(order), "shard": shard, "slot": slot}
            )

        schema = StructType(
            [
                rows.schema["row"],
                StructField("shard", IntegerType()),
                StructField("slot", LongType()),
            ]
        )
        bucketed = rows.select("row", shuffle_key, bucket).groupBy("bucket")
        shuffled = bucketed.cogroup(bucket_ends.groupBy("bucket")).applyInArrow(
            shuffle_bucket, schema
        )
        ordered = shuffled.sortWithinPartitions("shard", "slot").select(
            "row.*", "shard", "slot"
        )
        return store(ordered, path, partition_by=["shard"])


def _number_duplicates(
    rows: DataFrame, bucket_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a zero-based duplicate index ``copy``, and a version that avoids reading the payload.

    Numbering duplicates with a window would send them all to one task. Instead they are counted, then
    regenerated from that count in ranges of about one bucket each, spread across tasks.
    """
    sizes = store(rows.drop("row"))
    first_copy = F.lit(0).cast("long")
    duplicate_hashes = store(
        sizes.groupBy("hash").count().where(F.col("count") > 1).select("hash")
    )
    if duplicate_hashes.isEmpty():
        return rows.withColumn("copy", first_copy), sizes.withColumn("copy", first_copy)
    duplicate_hashes = broadcast_if_small(duplicate_hashes)
    duplicate_groups = rows.join(duplicate_hashes, "hash", "semi").groupBy(
        "hash", "size", F.col("row").alias("key")
    )
    counts = store(
        duplicate_groups.agg(
            F.first("row").alias("row"), F.count("*").alias("count")
        ).drop("key")
    )
    rows_per_task = F.ceil(bucket_bytes / F.col("size"))
    last_copy = F.col("count") - 1
    ranges = counts.withColumn(
        "start", F.explode(F.sequence(first_copy, last_copy, rows_per_task))
    )
    ranges = ranges.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "hash", "start"
    )
    copies = ranges.withColumn(
        "copy",
        F.explode(
            F.sequence("start", F.least(F.col("start") + rows_per_task - 1, last_copy))
        ),
    )
    unique_dfs = (
        df.join(duplicate_hashes, "hash", "anti").withColumn("copy", first_copy)
        for df in (rows, sizes)
    )
    return tuple(df.unionByName(copies.select(*df.columns)) for df in unique_dfs)


def _assign_shard_slots(
    positions: np.ndarray, total_rows: int, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map each position in the permutation to a shard and slot. Remainder rows go to the first shards."""
    shard_ids = np.arange(shards)
    starts = shard_ids * (total_rows // shards) + np.minimum(
        shard_ids, total_rows % shards
    )
    shard = np.searchsorted(starts, positions, side="right") - 1
    return shard.astype(np.int32), positions - starts[shard]
