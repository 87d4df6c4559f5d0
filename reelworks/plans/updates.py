"""Apply movie updates to the catalog and track the resulting changes.

Each update is a full movie record. The latest version wins regardless of arrival order: updates are
ordered by ``fetched_at`` (nulls are treated as oldest), with ties broken by ``update_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks import catalog
from reelworks.functions.columns import concat_matching_names
from reelworks.operators.dedupe import dedupe
from reelworks.operators.joins import semi_join
from reelworks.operators.sequences import label_runs, add_row_numbers
from reelworks.plans.preparation import filter_complete_records, cast_numeric_columns
from reelworks.plans.quality import rejection_reason
from reelworks.sources.scratch import materialize

VERSION_COLUMNS = ("fetched_at", "update_id")


def latest_first() -> list[Column]:
    return [F.desc_nulls_last(name) for name in VERSION_COLUMNS]


def get_latest_updates(
    raw_updates: DataFrame,
    required_columns: tuple[str, ...] = catalog.CLEANING_REQUIRED_COLUMNS,
) -> DataFrame:
    """Return the latest update per movie, ignoring updates missing any of ``required_columns``."""
    valid_updates = filter_complete_records(
        cast_numeric_columns(raw_updates), required_columns
    ).select(*catalog.COLUMNS, "update_id", "fetched_at")
    return dedupe(valid_updates, ["movie_id"], latest_first())


def get_invalid_updates(raw_updates: DataFrame) -> DataFrame:
    """Return deduplicated raw updates that lack an ID, title or year, with a rejection ``reason``."""
    invalid_updates = raw_updates.withColumn("reason", rejection_reason()).where(
        F.col("reason").isNotNull()
    )
    return dedupe(invalid_updates, ["update_id"])


def filter_newer_than_stored(
    latest_updates: DataFrame, stored_movies: DataFrame
) -> DataFrame:
    """Return updates that add a movie or supersede its stored row, with that row attached as ``previous``.

    A stored row without an ``update_id`` is older than any update. The stored table is first semi-joined
    to the updates, so a small batch is broadcast and the stored table is scanned without a shuffle.
    """
    previous_rows = semi_join(stored_movies, latest_updates, ["movie_id"]).select(
        "movie_id", F.struct("*").alias("previous")
    )
    return latest_updates.join(previous_rows, "movie_id", "left").where(
        _version_struct("") > _version_struct("previous.")
    )


def catalog_changes(movies: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return added and changed movies with their ``changed_columns``, excluding no-op updates."""
    old = movies.withColumn("is_known", F.lit(True)).alias("old")
    new = latest_updates.alias("new")
    is_known = F.col("is_known").isNotNull()
    change_flags = {
        name: ~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
        for name in catalog.ATTRIBUTES
    }
    changes = new.join(old, "movie_id", "left").select(
        "movie_id",
        F.when(is_known, "changed").otherwise("added").alias("change_type"),
        F.when(is_known, concat_matching_names(change_flags)).alias("changed_columns"),
        F.col("old.rating_score").alias("old_score"),
        F.col("new.rating_score").alias("new_score"),
        F.col("old.rating_count").alias("old_rating_count"),
        F.col("new.rating_count").alias("new_rating_count"),
    )
    return changes.where(~F.col("changed_columns").eqNullSafe(""))


def score_history(raw_updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each movie's score from updates with a timestamp and a score.

    Each period starts at the first update with a given score and ends at the next score change; the
    current period has a null ``valid_to``. Row numbering is distributed to avoid skew on hot keys.
    """
    scored_updates = filter_complete_records(
        cast_numeric_columns(raw_updates),
        [*catalog.CLEANING_REQUIRED_COLUMNS, "rating_score", "fetched_at"],
    )
    versions = scored_updates.select(
        "movie_id", "rating_score", *VERSION_COLUMNS
    ).distinct()
    versions = add_row_numbers(versions, ["movie_id", *VERSION_COLUMNS], name="place")
    periods = materialize(
        label_runs(versions, "place", ["movie_id", "rating_score"])
        .groupBy("movie_id", "rating_score", "run")
        .agg(
            F.min_by("update_id", "place").alias("first_update_id"),
            F.min("fetched_at").alias("valid_from"),
            F.count(F.lit(1)).alias("fetch_count"),
            F.min("place").alias("place"),
        )
    )
    period_ends = periods.select(
        "movie_id",
        F.col("place").alias("next_place"),
        F.col("valid_from").alias("valid_to"),
    )
    return (
        periods.withColumn("next_place", F.col("place") + F.col("fetch_count"))
        .join(period_ends, ["movie_id", "next_place"], "left")
        .select(
            "movie_id",
            "first_update_id",
            "rating_score",
            "valid_from",
            "valid_to",
            "fetch_count",
        )
    )


def _version_struct(prefix: str) -> Column:
    """Build a comparable version key. Structs compare field by field with nulls first, matching update order."""
    return F.struct(*[F.col(prefix + name).alias(name) for name in VERSION_COLUMNS])
