"""Publish the cleaned catalogue as a table or CSV files, and quarantine rejected records."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelworks import catalog
from reelworks.functions.numbers import bucket
from reelworks.plans import preparation, quality
from reelworks.sources.csv_files import read_catalog, write_csv
from reelworks.sources.stored import StoredTable


class IncompleteOutputError(RuntimeError):
    """Raised when the written output does not have the expected row count."""


def publish(cleaned_df: DataFrame, path: str) -> DataFrame:
    """Write ``cleaned_df`` to ``path``, partitioned by decade, and return the stored table.

    Readers see the previous version until the new one is fully written and its row count is validated.
    Rebalancing produces a few large files per decade and splits skewed decades across tasks.
    """
    write_metrics = Observation()

    def validate_row_count(written_df: DataFrame) -> None:
        if (actual := written_df.count()) != (expected := write_metrics.get["films"]):
            raise IncompleteOutputError(f"wrote {actual} of {expected} films to {path}")

    table = StoredTable(cleaned_df.sparkSession, path)
    rebalanced_df = cleaned_df.withColumn("decade", bucket("year")).hint(
        "rebalance", "decade"
    )
    # Count rows in the write tasks, whose metrics Spark records exactly once even if they are retried.
    rebalanced_df = rebalanced_df.observe(
        write_metrics, F.count(F.lit(1)).alias("films")
    )
    table.replace(rebalanced_df, partition_by=["decade"], check=validate_row_count)
    return table.read()


def describe_decades(published_df: DataFrame) -> DataFrame:
    """Compute control totals for each decade of a published catalogue."""
    return published_df.groupBy("decade").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.min("movie_id").alias("min_movie_id"),
        F.max("movie_id").alias("max_movie_id"),
        F.sum("rating_count").alias("total_rating_count"),
        F.avg("rating_score").alias("avg_rating"),
    )


def export_csv(cleaned_df: DataFrame, path: str) -> DataFrame:
    """Write ``cleaned_df`` as CSV to a new directory and return the films read back with the catalogue reader."""
    write_csv(cleaned_df.select(*catalog.COLUMNS), path)
    round_trip_df = preparation.cast_numeric_columns(
        read_catalog(cleaned_df.sparkSession, path)
    )
    return round_trip_df.select(*catalog.COLUMNS)


def quarantine(raw_df: DataFrame, path: str) -> DataFrame:
    """Write the records rejected by cleaning to ``path``, partitioned by reason, and return them."""
    table = StoredTable(raw_df.sparkSession, path)
    table.replace(quality.rejected_rows(raw_df), partition_by=["reason"])
    return table.read()
