"""Batch and streaming readers for the Parquet input tables."""

import math
import posixpath
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from reelworks import catalog

_CATALOG_STRING_SCHEMA = ", ".join(f"{name} STRING" for name in catalog.COLUMNS)

# Explicit schemas avoid schema inference from file footers and are required for streaming reads.
SCHEMAS = {
    "movies_raw": f"src_order BIGINT, {_CATALOG_STRING_SCHEMA}",
    "movie_files": "file_id BIGINT, file_name STRING, csv_text STRING",
    "movie_updates": f"update_id BIGINT, delivered_on DATE, fetched_at TIMESTAMP_NTZ, {_CATALOG_STRING_SCHEMA}",
    "text_lines": "line_id BIGINT, file_name STRING, line_text STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING",
    "ping_requests": (
        "request_id BIGINT, received_at TIMESTAMP_NTZ, pod STRING, client_ip STRING, "
        "url_path STRING, store_error STRING"
    ),
    "backend_log": "line_id BIGINT, pod STRING, message STRING",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING",
}

# Process backlogs in micro-batches of this size to limit reprocessing after a failure.
DEFAULT_BATCH_BYTES = 64 * 1024**3

_GLOB_CHARACTER = re.compile(r"[{}\[\]*?\\]")


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``<table>.parquet`` in ``data_dir``, which may be a file or a directory."""
    return posixpath.join(data_dir, f"{table}.parquet")


def is_parquet(location: str) -> bool:
    """Return whether ``location`` refers to a Parquet table rather than text files."""
    return location.rstrip("/").endswith(".parquet")


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet files using the schema of ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog export: ``src_order`` plus the catalog columns as strings."""
    return read_parquet(spark, path, "movies_raw")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table), table)


def balanced_partition_count(scan_df: DataFrame, up_to_waves: int = 1) -> int | None:
    """Return a partition count that spreads a table scan evenly across all cores.

    Return None if the scan already has more than ``up_to_waves`` tasks per core, since a shuffle
    would not help. Only the file listing is read.
    """
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    waves = max(math.ceil(scan_df.rdd.getNumPartitions() / cores), 1)
    return waves * cores if waves <= up_to_waves else None


def repartition_if_small(scan_df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work; leave a large one unchanged."""
    num_partitions = balanced_partition_count(scan_df)
    return scan_df.repartition(num_partitions) if num_partitions else scan_df


def stream_parquet(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive at ``path``, using the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", DEFAULT_BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(_as_glob_pattern(path))


def from_lines(
    spark: SparkSession, lines: Iterable[str | None], column: str = "line_text"
) -> DataFrame:
    """Create a single-column DataFrame with one row per string."""
    return spark.createDataFrame([(line,) for line in lines], f"`{column}` STRING")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def _as_glob_pattern(path: str) -> str:
    """Convert a Parquet path to an equivalent glob, since file stream sources reject single-file paths."""
    if _GLOB_CHARACTER.search(path) or not path.endswith(".parquet"):
        return path
    return path.removesuffix("parquet") + "{parquet}"
