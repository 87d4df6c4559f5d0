"""Queries over the ping service's requests and console log."""

from pyspark.sql import DataFrame, SparkSession

from reelworks.jobs import access_log
from reelworks.plans import pings
from reelworks.sources.scratch import new_scratch_path
from reelworks.sources.tables import read_table, table_path


def ping_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counter value, log line and JSON response for each ping."""
    return pings.ping_responses(read_table(spark, data_dir, "ping_requests"))


def client_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of pings per client."""
    return pings.client_running_count(read_table(spark, data_dir, "ping_requests"))


def store_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outage periods of the counter's backing store."""
    return pings.store_outages(read_table(spark, data_dir, "ping_requests"))


def ping_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings per pod and hour from the console log."""
    return pings.ping_log_counts(read_table(spark, data_dir, "backend_log"))


def access_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the requests parsed from the console log, quarantine malformed lines and return all lines, classified."""
    return access_log.run(
        spark,
        table_path(data_dir, "backend_log"),
        new_scratch_path(spark, "access-log"),
    ).lines
