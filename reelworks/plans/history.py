"""Film version history (SCD Type 2) and point-in-time catalogue snapshots after each daily delivery.

An update takes effect on its delivery date, and only if no newer update for the film had been delivered
by then. A late-arriving update therefore never changes an earlier snapshot or overwrites a newer record.
"""

import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelworks import catalog
from reelworks.operators.dedupe import dedupe
from reelworks.operators.joins import join_lookup, anti_join
from reelworks.operators.sequences import add_row_numbers
from reelworks.plans import genre_ledger
from reelworks.plans.preparation import filter_complete_records, cast_numeric_columns
from reelworks.plans.updates import VERSION_COLUMNS, latest_first
from reelworks.sources.scratch import materialize


class Versions(NamedTuple):
    """Two tables with the same columns, kept separate to avoid shuffling the initial catalogue with the updates."""

    starting: DataFrame
    fetched: DataFrame


def film_versions(films: DataFrame, raw_updates: DataFrame) -> Versions:
    """Return every version that took effect, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    The initial ``films`` have a null ``valid_from`` and ``update_id``; current versions have a null ``valid_to``.
    Each task first deduplicates to one update per film and day, which bounds the window size for hot keys.
    An update without a delivery date is effective from the start and replaces the initial record.
    """
    valid_updates = filter_complete_records(
        cast_numeric_columns(raw_updates), catalog.CLEANING_REQUIRED_COLUMNS
    )
    updates = valid_updates.select(
        *catalog.COLUMNS, *VERSION_COLUMNS, F.col("delivered_on").alias("valid_from")
    )
    first_updates = materialize(
        updates.groupBy("movie_id").agg(
            F.min(F.when(_supersedes_initial_record(), F.col("valid_from"))).alias(
                "valid_to"
            ),
            F.bool_or(F.col("valid_from").isNull()).alias("from_start"),
            F.bool_and(_supersedes_initial_record()).alias("all_newer"),
        )
    )
    if not first_updates.where(~F.col("all_newer")).isEmpty():
        new_film_updates = anti_join(
            updates.where(~_supersedes_initial_record()), films, ["movie_id"]
        )
        updates = updates.where(_supersedes_initial_record()).unionByName(
            new_film_updates
        )

    # The join reuses the partitioning from deduplication; the build side holds one date per updated film.
    deduped = dedupe(films.select(*catalog.COLUMNS), ["movie_id"])
    with_valid_to = deduped.join(first_updates.hint("shuffle_hash"), "movie_id", "left")
    null_columns = [
        F.lit(None).cast(updates.schema[name].dataType).alias(name)
        for name in (*VERSION_COLUMNS, "valid_from")
    ]
    initial = with_valid_to.where(~F.col("from_start").eqNullSafe(True)).select(
        *catalog.COLUMNS, *null_columns, "valid_to"
    )
    return Versions(
        initial,
        _effective_versions(
            dedupe(updates, ["movie_id", "valid_from"], latest_first())
        ),
    )


def catalog_as_of(versions: DataFrame, as_of: datetime.date) -> DataFrame:
    """Return each film's version after applying all deliveries up to and including ``as_of``."""
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    return versions.where(
        (valid_from.isNull() | (valid_from <= as_of))
        & (valid_to.isNull() | (valid_to > as_of))
    )


def genre_history(versions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute genre statistics ``as_of`` each ``delivered_on`` date in ``deliveries``.

    Daily snapshots are not rebuilt. Each version is added at ``valid_from`` and retracted at ``valid_to``,
    and only the few aggregate rows per genre are carried forward across days.
    """
    addition = F.struct(F.col("valid_from").alias("as_of"), F.lit(1).alias("sign"))
    retraction = F.when(
        F.col("valid_to").isNotNull(),
        F.struct(F.col("valid_to").alias("as_of"), F.lit(-1).alias("sign")),
    )
    changes = versions.select(
        *genre_ledger.CONTRIBUTION_COLUMNS, F.inline(F.array(addition, retraction))
    ).dropna(subset=["sign"])
    days = add_row_numbers(
        deliveries.select(F.col("delivered_on").alias("as_of")),
        ["as_of"],
        name="day_no",
    )
    deltas = join_lookup(
        genre_ledger.aggregate_deltas(changes, ["as_of"]), days, ["as_of"], "left"
    ).fillna({"day_no": 0})

    window = Window.partitionBy(*genre_ledger.AGGREGATE_KEYS).orderBy("day_no")
    last_day = F.coalesce(F.lead("day_no").over(window) - 1, F.lit(deliveries.count()))
    running_totals = deltas.select(
        *genre_ledger.AGGREGATE_KEYS,
        *[
            F.sum(name).over(window).alias(name)
            for name in genre_ledger.AGGREGATE_TYPES
        ],
        F.sequence("day_no", last_day).alias("days"),
    )
    return genre_ledger.finalize_genre_stats(
        join_lookup(
            running_totals.withColumn("day_no", F.explode("days")), days, ["day_no"]
        ),
        ["as_of"],
    )


def _supersedes_initial_record() -> Column:
    """Check whether an update supersedes the initial record. A dated update needs a fetch time or an id to do so."""
    return (
        F.col("fetched_at").isNotNull()
        | F.col("update_id").isNotNull()
        | F.col("valid_from").isNull()
    )


def _effective_versions(daily_updates: DataFrame) -> DataFrame:
    """Keep the daily updates that are newer than all earlier ones for the same film, and add ``valid_to``."""
    window = Window.partitionBy("movie_id").orderBy("valid_from")
    version = F.struct(*VERSION_COLUMNS)
    max_prior_version = F.max(version).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    effective = daily_updates.withColumn(
        "is_newer", F.coalesce(version > max_prior_version, F.lit(True))
    ).where("is_newer")
    return effective.drop("is_newer").withColumn(
        "valid_to", F.lead("valid_from").over(window)
    )
