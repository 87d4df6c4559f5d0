"""Durable counters over streams of lines, events and deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks import catalog
from reelworks.operators.profiling import column_profile
from reelworks.operators.words import count_words
from reelworks.plans.preparation import cast_numeric_columns
from reelworks.streaming.runner import RunningStream, publish_aggregate


def word_counts(
    lines: DataFrame, state_dir: str, every: str | None = None
) -> RunningStream:
    """Maintain a running count of each word seen since the stream started."""
    return publish_aggregate(
        count_words(lines, "line_text"), ["word"], state_dir, every
    )


def event_counts(
    events: DataFrame,
    state_dir: str,
    every: str | None = None,
    keys: Sequence[str] = ("user_id", "event_type"),
) -> RunningStream:
    """Maintain a running event count per key."""
    counts_df = events.groupBy(*keys).agg(F.count(F.lit(1)).alias("event_count"))
    return publish_aggregate(counts_df, keys, state_dir, every)


def delivery_profile(
    raw_updates_df: DataFrame, state_dir: str, every: str | None = None
) -> RunningStream:
    """Maintain per-column missing value rates for each daily delivery, to detect broken crawls early."""
    profile_df = column_profile(
        cast_numeric_columns(raw_updates_df), catalog.COLUMNS, by=["delivered_on"]
    ).drop("data_type")
    return publish_aggregate(
        profile_df, ["delivered_on", "column_name"], state_dir, every
    )
