"""Streaming jobs that maintain the ping service's counter and traffic metrics from its requests."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.functions.times import epoch_minute
from reelworks.operators.sequences import add_row_numbers
from reelworks.operators.sketches import single_stage_distinct
from reelworks.plans import pings
from reelworks.sources.scratch import materialize, scratch_scope
from reelworks.sources.sorted_tables import SortedTable
from reelworks.sources.stored import StoredTable
from reelworks.streaming.runner import (
    RETENTION,
    RunningStream,
    is_batch_applied,
    publish_aggregate,
    get_published_table,
    start,
)
from reelworks.streaming.seen_ids import NewIds, SeenIds

_MINUTE_KEYS = ("minute_no", "pod", "minute_start")


def ping_counter(
    requests: DataFrame, state_dir: str, every: str | None = None
) -> RunningStream:
    """Maintain a single ``ping_count`` across all pods; it is 0 until the first ping arrives."""
    spark = requests.sparkSession
    table = get_published_table(spark, state_dir)

    def publish_total(total: int, metadata: dict) -> None:
        total_df = spark.sql(
            "SELECT CAST(:total AS BIGINT) AS ping_count", {"total": total}
        )
        table.replace(total_df, notes=metadata | {"total": total})

    def increment_total(new_ids: NewIds, metadata: dict) -> None:
        publish_total(table.notes["total"] + new_ids.count(), metadata)

    if not table.exists():
        publish_total(0, {})
    return _start_deduplicated_stream(
        requests.where(pings.is_counted()).select("request_id"),
        state_dir,
        table,
        increment_total,
        every,
    )


def ping_numbers(
    requests: DataFrame, state_dir: str, every: str | None = None
) -> RunningStream:
    """Assign the next sequence number to each counted ping. Assigned numbers never change."""
    spark = requests.sparkSession
    counted_df = requests.where(pings.is_counted()).select("request_id", "received_at")
    template_df = counted_df.select(
        "request_id", F.lit(0).cast("long").alias("ping_count")
    )
    table = get_published_table(spark, state_dir).create_if_absent(template_df.schema)

    def assign_numbers(new_ids: NewIds, metadata: dict) -> None:
        offset = table.notes.get("total", 0)
        numbered_df = add_row_numbers(
            materialize(new_ids.rows(), spark), pings.request_order(), name="place"
        )
        table.add(
            numbered_df.withColumn("ping_count", F.col("place") + offset),
            metadata | {"total": offset + new_ids.count()},
        )

    return _start_deduplicated_stream(
        counted_df, state_dir, table, assign_numbers, every
    )


def minute_traffic(
    requests: DataFrame, state_dir: str, every: str | None = None
) -> RunningStream:
    """Maintain traffic metrics per pod and minute; late requests update their event-time minute.

    The published table is sorted by an extra column, ``minute_no``, the minutes since the Unix epoch.
    """
    spark = requests.sparkSession
    timestamped_df = requests.where(F.col("received_at").isNotNull()).drop("client_ip")

    def aggregate_by_minute(deduped_df: DataFrame) -> DataFrame:
        return pings.minute_traffic(deduped_df).withColumn(
            "minute_no", epoch_minute("minute_start")
        )

    table = get_published_table(spark, state_dir, SortedTable).create_if_absent(
        aggregate_by_minute(timestamped_df).schema, _MINUTE_KEYS
    )

    def upsert_minute_totals(new_ids: NewIds, metadata: dict) -> None:
        increments_df = materialize(aggregate_by_minute(new_ids.rows()), spark)
        sum_exprs = [
            F.sum(name).alias(name)
            for name in increments_df.drop(*_MINUTE_KEYS).columns
        ]
        table.add(
            increments_df.unionByName(table.look_up(increments_df))
            .groupBy(*_MINUTE_KEYS)
            .agg(*sum_exprs),
            metadata,
        )

    return _start_deduplicated_stream(
        timestamped_df, state_dir, table, upsert_minute_totals, every
    )


def daily_clients(
    requests: DataFrame, state_dir: str, every: str | None = None
) -> RunningStream:
    """Maintain an approximate daily count of distinct clients, using a few kilobytes of state per day."""
    daily_df = (
        requests.dropna(subset=["received_at", "client_ip"])
        .groupBy(F.col("received_at").cast("date").alias("request_day"))
        .agg(single_stage_distinct(F.col("client_ip")).alias("approx_clients"))
    )
    return publish_aggregate(daily_df, ["request_day"], state_dir, every)


def _start_deduplicated_stream(
    requests: DataFrame,
    state_dir: str,
    table: StoredTable,
    update_table: Callable[[NewIds, dict], None],
    every: str | None,
) -> RunningStream:
    """Start a stream that passes each batch's unseen requests to ``update_table``.

    ``update_table`` must commit its changes and the given metadata to ``table`` atomically. IDs are marked
    as seen only afterwards, so a batch replayed after a failure is either already committed and skipped,
    or still has all its new requests unseen.
    """
    seen_ids = SeenIds(table.spark, posixpath.join(state_dir, "seen"), RETENTION)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(table.spark):
            new_ids = seen_ids.new_in(batch_df, "request_id")
            if not is_batch_applied(table, batch_id):
                update_table(new_ids, {"batch_id": batch_id})
            seen_ids.remember(new_ids)

    return RunningStream(start(requests, state_dir, process_batch, every=every), table)
