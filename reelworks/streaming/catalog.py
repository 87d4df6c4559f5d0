"""Incrementally maintain the catalog and its genre statistics from a stream of updates.

Each micro-batch looks up only the movies it contains, regardless of catalog size. Lookups use
Spark's state store when only the latest update matters, and a table sorted by id when the previous
update must be retracted.
"""

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks import catalog
from reelworks.functions.numbers import to_int
from reelworks.jobs.merging import StoredCatalog
from reelworks.operators.dedupe import dedupe
from reelworks.plans import genre_ledger, preparation, updates
from reelworks.plans.quality import rejection_reason
from reelworks.sources.scratch import materialize, scratch_scope
from reelworks.sources.sorted_tables import SortedTable
from reelworks.sources.stored import StoredTable
from reelworks.streaming.runner import (
    RETENTION,
    RunningStream,
    is_batch_applied,
    get_published_table,
    start,
)


def ingest(
    raw_updates_df: DataFrame, state_dir: str, every: str | None = None
) -> RunningStream:
    """Upsert each movie's latest update into the :class:`StoredCatalog` at ``state_dir``, quarantining invalid records.

    The catalog may be bootstrapped from an export, but this stream must be its only source of updates.
    """
    spark = raw_updates_df.sparkSession
    stored_catalog = StoredCatalog(spark, state_dir, RETENTION)
    stored_catalog.prepare_for(raw_updates_df)
    is_valid = rejection_reason().isNull()
    group_keys = F.when(is_valid, to_int("movie_id")).alias("film"), F.when(
        ~is_valid, F.col("update_id")
    ).alias("rejected")
    update_struct = F.struct(
        *updates.VERSION_COLUMNS, *raw_updates_df.drop(*updates.VERSION_COLUMNS).columns
    )
    latest_df = raw_updates_df.groupBy(*group_keys).agg(
        F.max(update_struct).alias("fetch")
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(spark):
            updated_df = materialize(batch_df, spark)
            rejected_df = updated_df.where(F.col("film").isNull()).select("fetch.*")
            stored_catalog.quarantine.add(
                rejected_df.withColumn("reason", rejection_reason())
            )
            movies_df = preparation.cast_numeric_columns(
                updated_df.where(F.col("film").isNotNull()).select("fetch.*")
            )
            stored_catalog.films.add(movies_df.withColumn("origin", F.lit("streamed")))

    return RunningStream(
        start(latest_df, state_dir, upsert_batch, "update", every), stored_catalog.films
    )


def genre_stats(
    raw_updates_df: DataFrame, state_dir: str, every: str | None = None
) -> RunningStream:
    """Maintain per-genre counts and means over the latest record of each movie.

    The ``counted`` table holds each movie's current contribution, and ``tallies`` holds the running genre
    aggregates. Aggregates are committed before contributions, which makes retries idempotent: a replayed
    batch has either been applied already or can still find the contributions it needs to retract.
    """
    spark = raw_updates_df.sparkSession
    empty_contributions_df = _latest_contributions(
        spark.createDataFrame([], raw_updates_df.schema)
    )
    empty_aggregates_df = genre_ledger.aggregate_deltas(
        empty_contributions_df.withColumn("sign", F.lit(1))
    )
    contributions_table = SortedTable(
        spark, posixpath.join(state_dir, "counted"), RETENTION
    )
    contributions_table.create_if_absent(empty_contributions_df.schema, ["movie_id"])
    aggregates_table = StoredTable(
        spark, posixpath.join(state_dir, "tallies"), RETENTION
    ).create_if_absent(empty_aggregates_df.schema)
    stats_table = get_published_table(spark, state_dir).create_if_absent(
        genre_ledger.finalize_genre_stats(empty_aggregates_df).schema
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            latest_df = materialize(_latest_contributions(batch_df), spark)
            updated_df = materialize(
                updates.filter_newer_than_stored(
                    latest_df, contributions_table.look_up(latest_df)
                )
            )
            if not is_batch_applied(aggregates_table, batch_id):
                totals_df = genre_ledger.merge_aggregates(
                    aggregates_table.read().unionByName(
                        genre_ledger.aggregate_deltas(_contribution_deltas(updated_df))
                    )
                )
                aggregates_table.replace(
                    totals_df.where(F.col("entries") != 0), notes={"batch_id": batch_id}
                )
            contributions_table.add(updated_df)
            stats_table.replace(
                genre_ledger.finalize_genre_stats(aggregates_table.read())
            )

    # Spark cannot prune columns through foreachBatch, so select the required ones on the stream itself.
    projected_df = raw_updates_df.select(
        *catalog.GENRE_REQUIRED_COLUMNS, "rating_count", *updates.VERSION_COLUMNS
    )
    return RunningStream(
        start(projected_df, state_dir, apply_batch, every=every), stats_table
    )


def _latest_contributions(raw_updates_df: DataFrame) -> DataFrame:
    """Return each movie's latest complete update, with only the columns needed for genre statistics."""
    complete_df = preparation.filter_complete_records(
        preparation.cast_numeric_columns(raw_updates_df), catalog.GENRE_REQUIRED_COLUMNS
    )
    contributions_df = complete_df.select(
        "movie_id", *updates.VERSION_COLUMNS, *genre_ledger.CONTRIBUTION_COLUMNS
    )
    return dedupe(contributions_df, ["movie_id"], updates.latest_first())


def _contribution_deltas(updated_df: DataFrame) -> DataFrame:
    """Emit each updated movie's new contribution with ``sign`` 1 and a retraction of its previous one with -1."""
    addition, retraction = (
        F.struct(
            F.lit(sign).alias("sign"),
            *[
                F.col(prefix + name).alias(name)
                for name in genre_ledger.CONTRIBUTION_COLUMNS
            ]
        )
        for sign, prefix in ((1, ""), (-1, "previous."))
    )
    return updated_df.select(F.inline(F.array(addition, retraction)))
