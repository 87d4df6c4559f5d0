"""Helpers for materialising intermediate DataFrames and adding columns to arbitrary input schemas."""

import os
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.functions.columns import as_column
from reelworks.sources.scratch import SHUFFLE_CLEANUP_SETTING, new_scratch_path

# A hash table with this many keys takes about 100 MB.
MAX_BROADCAST_KEYS = 1_000_000

# Rows can be megabytes each, so the writer must check the page size starting from the first row.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.page.size.row.check.min": "1"}


def job(func: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job that takes a SparkSession so that shuffle files are cleaned up after each of its steps.

    Operators materialise any result they reuse, so retained shuffle files only waste disk space. An explicit
    session setting is never overridden, and the operators themselves never modify the configuration.
    """

    @wraps(func)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
            return func(spark, *args, **kwargs)
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            return func(spark, *args, **kwargs)
        finally:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)

    return wrapper


def store(
    df: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` (in the shared scratch directory by default) and read it back.

    The result survives executor loss, so upstream shuffle files can be cleaned up; see :func:`job`.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "step")
    df.write.options(**_PARQUET_OPTIONS).partitionBy(*partition_by).parquet(path)
    return (
        spark.read.schema(df.schema).parquet(path).select(*map(as_column, df.columns))
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``keys`` if it has at most ``MAX_BROADCAST_KEYS`` rows.

    Triggers a count and expects a materialised table with a few numeric columns. Broadcasting avoids
    shuffling the document texts; larger tables fall back to a shuffle join.
    """
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def row_struct(df: DataFrame, without: Sequence[str] = ()) -> Column:
    """Pack the columns of ``df`` into a struct named ``row`` to avoid name collisions with temporary columns."""
    return F.struct(*map(as_column, df.drop(*without).columns)).alias("row")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> list[Column]:
    """Return the composite key (``doc_id``, ``text_key``), which identifies documents despite null or duplicate ids."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
    ]


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Return the ceiling of ``dividend / divisor`` using integer arithmetic."""
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
