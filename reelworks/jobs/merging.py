"""Upsert incremental updates into a stored catalogue."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks import catalog
from reelworks.operators.joins import semi_join, anti_join
from reelworks.plans import updates
from reelworks.sources.scratch import materialize, scratch_scope
from reelworks.sources.stored import RetentionPolicy, StoredTable


class StoredCatalog:
    """A catalogue with one row per film in ``<path>/films`` and invalid updates in ``<path>/quarantine``.

    A film's ``origin`` is ``kept`` if it is unchanged since the initial load, ``updated`` if an update
    replaced its initial row, and ``inserted`` if it first arrived as an update. Streaming jobs do not
    read the existing rows, so they mark the rows they write as ``streamed``.
    """

    def __init__(
        self, spark: SparkSession, path: str, retention: RetentionPolicy | None = None
    ):
        self.spark = spark
        self.films = StoredTable(spark, posixpath.join(path, "films"), retention)
        self.quarantine = StoredTable(
            spark, posixpath.join(path, "quarantine"), retention
        )

    def start_with(self, films: DataFrame) -> None:
        """Overwrite the catalogue with ``films`` as the initial load."""
        initial_df = films.select(
            *catalog.COLUMNS,
            F.lit("kept").alias("origin"),
            F.lit(None).cast("long").alias("update_id"),
            F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        )
        self.films.replace(initial_df, keys=["movie_id"])

    def prepare_for(self, raw_updates: DataFrame) -> None:
        """Create empty ``films`` and ``quarantine`` tables if they do not exist."""
        inserts_df = updates.get_latest_updates(raw_updates).withColumn(
            "origin", F.lit("inserted")
        )
        self.films.create_if_absent(inserts_df.schema, ["movie_id"])
        self.quarantine.create_if_absent(
            updates.get_invalid_updates(raw_updates).schema, ["update_id"]
        )

    def merge(self, raw_updates: DataFrame) -> None:
        """Upsert a batch of updates, writing only new or changed rows.

        The merge is idempotent: replaying a batch writes nothing, and an interrupted merge is safe
        to retry. Batches may arrive in any order.
        """
        self.prepare_for(raw_updates)
        with scratch_scope(self.spark):
            invalid_df = materialize(
                updates.get_invalid_updates(raw_updates), self.spark
            )
            already_quarantined_df = semi_join(
                self.quarantine.read(), invalid_df, ["update_id"]
            )
            self.quarantine.add(
                anti_join(invalid_df, already_quarantined_df, ["update_id"])
            )

            latest_df = materialize(updates.get_latest_updates(raw_updates), self.spark)
            existing_df = self.films.read().select(
                "movie_id", "origin", *updates.VERSION_COLUMNS
            )
            is_from_export = F.col("previous.origin") != "inserted"
            origin = F.when(is_from_export, "updated").otherwise("inserted")
            self.films.add(
                updates.filter_newer_than_stored(latest_df, existing_df).withColumn(
                    "origin", origin
                )
            )
