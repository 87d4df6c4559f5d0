"""Parse the service's console log into a typed requests table, with line counts for reconciliation."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.jobs.concurrency import map_concurrently
from reelworks.jobs.reporting import report
from reelworks.plans.access_log import (
    ACCESS,
    KINDS,
    OTHER,
    REQUEST_COLUMNS,
    parse_lines,
)
from reelworks.sources.scratch import materialize
from reelworks.sources.stored import StoredTable
from reelworks.sources.tables import read_parquet


@dataclass(frozen=True)
class AccessLogResult:
    """All parsed ``lines``, and the stored ``requests``, ``quarantine`` and ``line_counts`` tables."""

    lines: DataFrame
    requests: DataFrame
    quarantine: DataFrame
    line_counts: DataFrame


def run(spark: SparkSession, source: str, output: str) -> AccessLogResult:
    """Parse the log at ``source`` once, without a shuffle, and write three tables under ``output``.

    ``quarantine`` holds the raw unparseable lines. ``line_counts`` has one row per kind, including
    zero counts, and sums to the input row count.
    """
    parsed_df = parse_lines(read_parquet(spark, source, "backend_log"))
    kind = F.col("kind")
    lines_df = materialize(
        parsed_df.withColumn("message", F.when(kind == OTHER, F.col("message")))
    )
    counts_df = lines_df.agg(*[F.count_if(kind == name).alias(name) for name in KINDS])
    tables = {
        "requests": lines_df.where(kind == ACCESS).select(
            "line_id", "pod", *REQUEST_COLUMNS
        ),
        "quarantine": lines_df.where(kind == OTHER).select("line_id", "pod", "message"),
        "line_counts": counts_df.unpivot([], list(KINDS), "kind", "line_count"),
    }

    def write_table(name: str) -> DataFrame:
        table = StoredTable(spark, posixpath.join(output, name))
        table.replace(tables[name])
        return table.read()

    result = AccessLogResult(
        lines_df.drop("message"),
        **map_concurrently(spark, write_table, {name: name for name in tables})
    )
    report("Lines by kind", result.line_counts)
    return result
