"""Reconstruct the ping service's activity from its request table and console log.

Each request to the ping path increments a shared counter, unless the counter's store fails. The
log store may deliver a request more than once; rows with the same ``request_id`` are duplicates.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.functions.times import clock_text, start_of_minute
from reelworks.operators.joins import join_lookup
from reelworks.operators.sequences import label_runs, add_row_numbers
from reelworks.sources.scratch import materialize

# The service's endpoint, its name, and the log line format for each ping.
PING_PATH = "/api/ping"
SERVICE_NAME = "flask-backend"
LOG_LINE = "[%s] received /api/ping request"

# Matches a log timestamp and captures the date and hour. The date is validated after aggregation.
_LOGGED_HOUR = (
    r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3])):[0-5][0-9]:[0-5][0-9]"
)


def is_ping() -> Column:
    return F.col("url_path") == PING_PATH


def store_failed() -> Column:
    """Check whether the store failed. Any non-null error message counts, even an empty one."""
    return F.col("store_error").isNotNull()


def is_counted() -> Column:
    """Check whether a request incremented the counter."""
    return is_ping() & ~store_failed()


def request_order() -> list[Column]:
    """Return the request sort order: timestamp (nulls last), then id."""
    return [F.asc_nulls_last("received_at"), F.asc("request_id")]


def ping_responses(requests: DataFrame) -> DataFrame:
    """Reconstruct each ping's counter value, log line and JSON response.

    The service reports ``ok`` even when its store fails; the counter value is then null.
    """
    pings = (
        requests.where(is_ping())
        .select("request_id", "received_at", "store_error")
        .distinct()
    )
    # Sort failures last so that a successful ping's row number equals its counter value.
    numbered = add_row_numbers(pings, [store_failed(), *request_order()], name="place")
    ping_count = F.when(~store_failed(), F.col("place"))
    body = F.struct(
        F.lit("ok").alias("status"),
        F.lit(SERVICE_NAME).alias("service"),
        F.coalesce(F.concat(F.lit("error: "), "store_error"), F.lit("ok")).alias(
            "redis"
        ),
        ping_count.alias("ping_count"),
    )
    log_line = F.when(
        F.col("received_at").isNotNull(),
        F.format_string(LOG_LINE, clock_text("received_at")),
    )
    return numbered.select(
        "request_id",
        ping_count.alias("ping_count"),
        log_line.alias("log_line"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("body"),
    )


def client_running_count(requests: DataFrame) -> DataFrame:
    """Compute the running count of successful pings per client IP."""
    pings = (
        requests.where(is_counted())
        .select("request_id", "client_ip", "received_at")
        .distinct()
    )
    return add_row_numbers(pings, request_order(), ["client_ip"], "running_count").drop(
        "received_at"
    )


def store_outages(requests: DataFrame) -> DataFrame:
    """Group consecutive pings with store failures into outages, and find each outage's recovery time."""
    timestamped = requests.where(is_ping() & F.col("received_at").isNotNull())
    pings = timestamped.select(
        "request_id", "received_at", store_failed().alias("failed")
    ).distinct()
    pings = add_row_numbers(pings, request_order(), name="place")
    outages = (
        label_runs(pings.where("failed"), "place")
        .groupBy("run")
        .agg(
            F.min_by("request_id", "place").alias("first_request_id"),
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("last_failed_at"),
            F.count(F.lit(1)).alias("failed_count"),
            (F.max("place") + 1).alias("place"),
        )
    )
    outages = materialize(outages.drop("run"))
    recoveries = join_lookup(pings, outages.select("place"), ["place"]).select(
        "place", F.col("received_at").alias("recovered_at")
    )
    return outages.join(recoveries, "place", "left").drop("place")


def minute_traffic(unique_requests: DataFrame) -> DataFrame:
    """Count requests, pings and failed pings per pod and minute. Also supports streaming DataFrames."""
    return unique_requests.groupBy(
        "pod", start_of_minute("received_at").alias("minute_start")
    ).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(is_ping()).alias("ping_count"),
        F.count_if(is_ping() & store_failed()).alias("failed_pings"),
    )


def ping_log_counts(logs: DataFrame) -> DataFrame:
    """Count pings per pod and hour from console logs, whose lines may be truncated or concatenated."""
    prefix, suffix = map(re.escape, LOG_LINE.split("%s"))
    logged_hours = F.regexp_extract_all(
        "message", F.lit(prefix + _LOGGED_HOUR + suffix), 1
    )
    counts = (
        logs.select("pod", F.explode(logged_hours).alias("hour"))
        .groupBy("pod", "hour")
        .agg(F.count(F.lit(1)).alias("ping_count"))
    )
    hour_start = (
        F.concat("hour", F.lit(":00:00")).try_cast("timestamp_ntz").alias("hour_start")
    )
    return counts.select("pod", hour_start, "ping_count").where(
        F.col("hour_start").isNotNull()
    )
