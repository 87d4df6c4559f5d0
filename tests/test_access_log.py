"""Test request parsing from the console log. All log lines and IP addresses are synthetic."""

import re
from datetime import date, datetime
from itertools import product

from reelworks.jobs import access_log
from reelworks.plans.access_log import VALID_TIME
from tests import odd_tables
from tests.support import assert_same_rows

PING_LINE = "[2024-02-29 23:59:59] received /api/ping request"
ACCESS_LINE = 'Fe80::1 - - [2025-03-09 02:30:00] "GET /a%20b?q=[甲]\t HTTP/1.1" 007 -'
EXPECTED_REQUEST = ("Fe80::1", datetime(2025, 3, 9, 2, 30), "GET", "/a%20b?q=[甲]\t", 7)
INVALID_REPLACEMENTS = [
    ("GET", "get"),
    ("007", "0077"),
    ("007", "２００"),
    ("03-09", "02-29"),
    ("/a", "/ a"),
    ("Fe", "Ge"),
]
LINES_BY_KIND = {
    "access": [
        ACCESS_LINE,
        ACCESS_LINE,
        ACCESS_LINE + "\r",
        PING_LINE * 3000 + ACCESS_LINE,
    ],
    "ping": [
        PING_LINE,
        f"x{PING_LINE}y",
        ACCESS_LINE + PING_LINE,
        f"{PING_LINE} {ACCESS_LINE}",
        PING_LINE + ACCESS_LINE.replace("02:30", "24:00"),
    ],
    "other": [
        *(
            None,
            "",
            PING_LINE.upper(),
            PING_LINE.replace("2024", "2100") + ACCESS_LINE,
            ACCESS_LINE + "\n",
            ACCESS_LINE + "\r\r",
        ),
        *(ACCESS_LINE.replace(*replacement) for replacement in INVALID_REPLACEMENTS),
    ],
}


def test_timestamp_pattern_matches_only_valid_dates():
    for year, month, day in product(
        [0, 1, 4, 100, 400, 1900, 2000, 2023, 2024, 9996], range(14), range(33)
    ):
        try:
            is_valid = bool(date(year, month, day))
        except ValueError:
            is_valid = False
        assert (
            bool(re.fullmatch(VALID_TIME, f"{year:04}-{month:02}-{day:02} 23:59:59"))
            == is_valid
        )


def test_every_line_is_stored_quarantined_or_counted(spark, tmp_path):
    lines = list(
        enumerate(
            (kind, message)
            for kind, messages in LINES_BY_KIND.items()
            for message in messages
        )
    )
    odd_tables.write_table(
        tmp_path / "log.parquet",
        "backend_log",
        [(n, None, message) for n, (_, message) in lines],
    )
    result = access_log.run(spark, str(tmp_path / "log.parquet"), str(tmp_path / "out"))
    assert_same_rows(
        result.lines.select("line_id", "kind"), [(n, kind) for n, (kind, _) in lines]
    )
    assert_same_rows(
        result.requests,
        [(n, None, *EXPECTED_REQUEST) for n, (kind, _) in lines if kind == "access"],
    )
    assert_same_rows(
        result.quarantine,
        [(n, None, message) for n, (kind, message) in lines if kind == "other"],
    )
    assert_same_rows(
        result.line_counts,
        [(kind, len(messages)) for kind, messages in LINES_BY_KIND.items()],
    )
