"""Queries that run a streaming job over all available data in a table and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelworks.sources.scratch import new_scratch_path
from reelworks.sources.tables import stream_parquet, table_path
from reelworks.streaming import catalog, counters, pings
from reelworks.streaming.runner import RunningStream


def ping_counter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service's durable global ping counter."""
    return _run_stream_to_completion(
        spark, data_dir, "ping_requests", pings.ping_counter
    )


def stream_ping_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counter value assigned to each incoming ping."""
    return _run_stream_to_completion(
        spark, data_dir, "ping_requests", pings.ping_numbers
    )


def stream_minute_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, pings and store failures per pod and minute."""
    return _run_stream_to_completion(
        spark, data_dir, "ping_requests", pings.minute_traffic
    ).drop("minute_no")


def stream_daily_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate number of distinct clients per day."""
    return _run_stream_to_completion(
        spark, data_dir, "ping_requests", pings.daily_clients
    )


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in ``text_lines``."""
    return _run_stream_to_completion(
        spark, data_dir, "text_lines", counters.word_counts
    )


def stream_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per user and event type."""
    return _run_stream_to_completion(spark, data_dir, "events", counters.event_counts)


def stream_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing-value rate per column for each daily delivery."""
    return _run_stream_to_completion(
        spark, data_dir, "movie_updates", counters.delivery_profile
    )


def stream_catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid update for each movie."""
    return _run_stream_to_completion(
        spark, data_dir, "movie_updates", catalog.ingest
    ).drop("origin")


def stream_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count and means per genre, using the latest update for each movie."""
    return _run_stream_to_completion(
        spark, data_dir, "movie_updates", catalog.genre_stats
    )


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[[DataFrame, str], RunningStream],
) -> DataFrame:
    stream = stream_parquet(spark, table_path(data_dir, table), table)
    return job(stream, new_scratch_path(spark, "stream")).finish()
