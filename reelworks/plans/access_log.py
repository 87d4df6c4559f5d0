"""Request parsing for the service's console log, which interleaves its ping lines with web server output."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.functions.columns import with_pushdown_barrier
from reelworks.plans.pings import LOG_LINE

ACCESS, PING, OTHER = KINDS = ("access", "ping", "other")
REQUEST_COLUMNS = ("client_ip", "logged_at", "http_method", "url_path", "http_status")

# Patterns for a timestamp with a valid calendar date in the years 1 to 9999.
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_NON_LEAP_MONTH_DAY = "(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_DATE = f"(?:(?!0000)[0-9]{{4}}-{_NON_LEAP_MONTH_DAY}|(?:[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)-02-29)"
VALID_TIME = f"{_DATE} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

_PING = VALID_TIME.join(map(re.escape, LOG_LINE.split("%s")))
# A web server access log entry, for example: 10.0.0.7 - - [2025-03-01 08:00:00] "GET /api/ping HTTP/1.1" 200 -
_REQUEST = rf'[0-9A-Fa-f.:]++ - - \[{VALID_TIME}\] "[A-Z]++ [^ "\r\n]++ HTTP/[0-9.]++" [0-9]{{3}} (?:[0-9]++|-)'
_ACCESS_LINE = rf"\A(?:{_PING})*+({_REQUEST})\r?\z"


def parse_lines(log: DataFrame) -> DataFrame:
    """Classify each line by ``kind`` and extract the ``REQUEST_COLUMNS``, as logged, from ``access`` lines.

    An access line is one complete request, optionally prefixed by pings on the same line and followed by a CR.
    Any other line is a ``ping`` if it contains one. All remaining lines, including null messages, are ``other``.
    """
    # No request field contains a space, so one regex match and a split extract them all.
    fields = F.split(F.regexp_extract("message", _ACCESS_LINE, 1), " ").alias("parts")
    is_access = F.coalesce(F.size("parts") > 1, F.lit(False))
    client_ip, _, _, date, time, method, path, _, status = (
        F.get("parts", index) for index in range(9)
    )
    request_values = (
        client_ip,
        F.concat_ws(" ", date.substr(2, 10), time.substr(1, 8)).cast("timestamp_ntz"),
        F.substr(method, F.lit(2)),
        path,
        status.cast("int"),
    )
    kind = (
        F.when(is_access, ACCESS)
        .when(F.col("message").rlike(_PING), PING)
        .otherwise(OTHER)
    )
    columns = {
        name: F.when(is_access, value)
        for name, value in zip(REQUEST_COLUMNS, request_values, strict=True)
    }
    return (
        log.select("*", with_pushdown_barrier(fields))
        .withColumns({"kind": kind, **columns})
        .drop("parts")
    )
