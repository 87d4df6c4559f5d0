"""Helpers for starting streaming queries and publishing their results."""

import posixpath
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelworks.session import default_settings
from reelworks.sources.filesystem import Location
from reelworks.sources.stored import RetentionPolicy, StoredTable
from reelworks.sources.tables import escape_glob

Table = TypeVar("Table", bound=StoredTable)

# Retention policy for the table versions published by a running stream.
RETENTION = RetentionPolicy()

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class RunningStream:
    """A started ``query`` and the ``table`` it publishes to, which can be read at any time."""

    query: StreamingQuery
    table: StoredTable

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the published rows."""
        self.query.awaitTermination()
        return self.table.read()


def get_published_table(
    spark: SparkSession, state_dir: str, table_cls: type[Table] = StoredTable
) -> Table:
    """Return an aggregation job's output table under ``state_dir``."""
    return table_cls(spark, posixpath.join(state_dir, "published"), RETENTION)


def start(
    stream_df: DataFrame,
    state_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch of ``stream_df``, resuming from the checkpoint in ``state_dir``.

    The query processes the available data and stops, unless ``every`` sets a trigger interval (such as
    ``"10 seconds"``). The last batch is replayed after a failure, so ``process_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(availableNow=True)
        if every is None
        else writer.trigger(processingTime=every)
    )
    # The query copies the session config when it starts.
    with default_settings(stream_df.sparkSession, _STATE_STORE_SETTINGS):
        return writer.start(checkpointLocation=posixpath.join(state_dir, "checkpoint"))


def publish_aggregate(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    state_dir: str,
    every: str | None = None,
) -> RunningStream:
    """Upsert the results of a streaming aggregation into a table keyed by ``keys``.

    Each batch writes only the rows it changed, and the writes are idempotent.
    """
    table = get_published_table(aggregate_df.sparkSession, state_dir).create_if_absent(
        aggregate_df.schema, keys
    )
    return RunningStream(
        start(
            aggregate_df,
            state_dir,
            lambda batch_df, _: table.add(batch_df),
            "update",
            every,
        ),
        table,
    )


def is_batch_applied(table: StoredTable, batch_id: int) -> bool:
    """Return whether this batch is already committed to ``table``.

    Spark only replays the last batch, so an earlier ``batch_id`` raises an error.
    """
    last_applied = table.notes.get("batch_id", -1)
    if batch_id < last_applied:
        raise RuntimeError(
            f"batch {batch_id} follows batch {last_applied}: the checkpoint is not this table's"
        )
    return batch_id == last_applied


def get_batch_files(spark: SparkSession, state_dir: str, batch_id: int) -> list[str]:
    """Return a batch's input paths from the file source log in the checkpoint.

    Zero-byte files produce no rows, so this is the only way to find them without listing the folder again.
    """
    checkpoint = Location(spark, state_dir) / "checkpoint"

    def read_log_offset(batch_number: int) -> int:
        return int(
            re.search(
                r'"logOffset":(\d+)',
                (checkpoint / f"offsets/{batch_number}").read_text(),
            )[1]
        )

    log_offsets = range(
        read_log_offset(batch_id - 1) + 1 if batch_id else 0,
        read_log_offset(batch_id) + 1,
    )
    logs = [
        checkpoint / f"sources/0/{offset}{suffix}"
        for offset in log_offsets
        for suffix in ("", ".compact")
    ]
    entries_df = spark.read.json(
        [escape_glob(log.uri) for log in logs if log.exists()],
        "path STRING, batchId BIGINT",
    )
    return sorted(
        {
            unquote(row.path)
            for row in entries_df.where(F.col("batchId") >= log_offsets.start).collect()
        }
    )
