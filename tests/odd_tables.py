"""Generate small synthetic input tables with far more dirty data and edge cases than real inputs."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelworks import catalog
from reelworks.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

SPACES = [" ", "  ", "\t", "\n", "\x1c", "\x85", "\xa0", chr(0x2028), chr(0x3000)]
WORDS = [
    "red",
    "Red",
    "red,",
    "fox",
    "甲",
    "乙丙",
    "a" + chr(0x200B) + "b",
    '"q"',
    "back\\",
    "😀",
    "x" * 70,
    "NA",
]

# Just before a DST transition: New York clocks jump from 02:00 to 03:00 on this date.
START = datetime(2025, 3, 9, 1, 50)


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to ``output_dir``. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_table(path: Path, name: str, table_rows: list[tuple]) -> None:
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in table_rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def rows(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    raw = [(position * 3 - 50, *_random_film_record(rng)) for position in range(1500)]
    updates = [
        (
            n,
            date(2025, 3, 1 + n // 150),
            _random_timestamp(rng, step=timedelta(hours=9), steps=4),
            *_random_film_record(rng, ids=900),
        )
        for n in range(600)
    ]
    tables = {
        "movies_raw": raw,
        "movie_files": [
            (5 - n, "same.csv", text) for n, text in enumerate(generate_csv_texts(rng))
        ],
        "movie_updates": updates + rng.choices(updates, k=60),
        "text_lines": [(n, None, _random_text(rng)) for n in range(300)],
        "documents": [
            (n, _random_text(rng), rng.choice(["en", "EN", "", None]))
            for n in range(200)
        ],
        "ping_requests": _random_requests(rng),
        "backend_log": [
            (n, _random_pod(rng), _random_log_line(rng)) for n in range(400)
        ],
        "events": [
            (
                n % 50,
                _random_timestamp(rng),
                rng.choice([1, 1, 2, 0, None]),
                rng.choice(["view", "View", "", None]),
            )
            for n in range(300)
        ],
    }
    for table_rows in tables.values():
        rng.shuffle(table_rows)
    return tables


def generate_csv_texts(rng: random.Random) -> list[str | None]:
    """Generate well-formed CSV file contents in every dialect used by deliveries."""
    texts = [None, "", "\n\n", ",".join(catalog.COLUMNS), chr(0xFEFF), "other\r\n1\r\n"]
    for file_index in range(10):
        header = list(catalog.COLUMNS) + (
            ["runtime", "a.b`c", "Title"] if file_index % 3 == 0 else []
        )
        header = [name for name in header if name != "collect_count" or file_index % 4]
        if file_index % 2:
            rng.shuffle(header)
        line_ending = rng.choice(["\n", "\r\n"])
        buffer = io.StringIO()
        buffer.write(rng.choice(["", chr(0xFEFF), line_ending]))
        writer = csv.writer(
            buffer,
            lineterminator=line_ending,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(header)
        for _ in range(400 if file_index == 1 else 40):
            record = dict(zip(catalog.COLUMNS, _random_film_record(rng), strict=True))
            fields = [record.get(name, rng.choice(["90", ""])) or "" for name in header]
            writer.writerow(
                rng.choices(
                    [fields, fields[:4], [*fields, "more", ""], header, []],
                    [30, 1, 1, 1, 1],
                )[0]
            )
        texts.append(
            buffer.getvalue()
            if file_index % 2
            else buffer.getvalue().removesuffix(line_ending)
        )
    return texts


def _sample_with_edge_cases(rng: random.Random, typical, *edge_cases):
    return typical if rng.random() < 0.85 else rng.choice(edge_cases)


def _random_film_record(rng: random.Random, ids: int = 700) -> tuple:
    movie_id = 12 if rng.random() < 0.33 else rng.randrange(-5, ids)
    year = rng.choice([1989, 1990, 1994, 1999, 2001, 2020])
    genres = _random_delimited_list(
        rng,
        ["剧情", "剧情", "Drama", "Crime"],
        ["", " Drama", "drama", "DRAMA\t", "É", "é", "😀", "／"],
    )
    return (
        _sample_with_edge_cases(
            rng,
            str(movie_id),
            None,
            f"{movie_id}.0",
            f" {movie_id} ",
            f"m{movie_id}",
            "2147483648",
            "-2147483648",
            "0012",
            ".",
        ),
        _sample_with_edge_cases(
            rng,
            f"t{rng.randrange(120)}",
            None,
            "",
            "  ",
            "\t",
            "NA",
            'a "b", c',
            " pad ",
            "#x",
            "null",
        ),
        _sample_with_edge_cases(rng, f"t{rng.randrange(120)}", None, None, "", " "),
        _sample_with_edge_cases(
            rng,
            str(year),
            None,
            f"{year}.7",
            "-5",
            "0",
            "2147483647",
            "-2147483648",
            "１９９４",
            "1994年",
            "",
        ),
        _sample_with_edge_cases(
            rng,
            str(rng.randrange(8, 21) / 2),
            *[
                None,
                "NaN",
                "nan",
                "n/a",
                "",
                "11",
                "-1",
                "0",
                "7.45",
                "6.5e0",
                " 8.005 ",
                "1.5d",
            ],
            *(["inf", "-Infinity"] if genres and "Crime" in genres else []),
        ),
        _sample_with_edge_cases(
            rng,
            str(rng.choice([1, 5, 5, 80, 70000, 140000])),
            None,
            "0",
            "-3",
            "1,234",
            "1e3",
            "2147483647",
        ),
        _sample_with_edge_cases(
            rng,
            str(rng.randrange(200000)),
            None,
            "--",
            "-70000",
            "2147483647",
            "2147483648",
            "5.",
        ),
        genres,
        _random_delimited_list(
            rng, ["US", "US", "US", "FR", "中国"], ["", "us", "US ", "Z", "ｚ", "𝒵"]
        ),
        _random_delimited_list(rng, ["Ann", "Bo", "Cy"], ["", " Ann", "Di"]),
        _random_text(rng),
    )


def _random_delimited_list(
    rng: random.Random, typical: list[str], edge_cases: list[str]
) -> str | None:
    entries = [
        _sample_with_edge_cases(rng, rng.choice(typical), *edge_cases)
        for _ in range(rng.choice([1, 1, 2, 3, 5]))
    ]
    return _sample_with_edge_cases(rng, "/".join(entries), None, "", "/")


def _random_text(rng: random.Random) -> str | None:
    text = "".join(
        rng.choice(WORDS) + rng.choice(SPACES) for _ in range(rng.randrange(1, 12))
    )
    return _sample_with_edge_cases(rng, text, None, "", " ", "\n\n", "one\n\nand, two")


def _random_timestamp(
    rng: random.Random, step: timedelta = timedelta(seconds=29.999999), steps: int = 160
) -> datetime | None:
    return _sample_with_edge_cases(
        rng, START + step * rng.randrange(steps), None, START
    )


def _random_pod(rng: random.Random) -> str | None:
    return rng.choice(["a", "a", "b", "", None])


def _random_requests(rng: random.Random) -> list[tuple]:
    requests = [
        (
            n * 7 - 100,
            _random_timestamp(rng),
            _random_pod(rng),
            rng.choice(
                ["10.0.0.1", "10.0.0.1", f"10.1.0.{rng.randrange(60)}", "::1", "", None]
            ),
            _sample_with_edge_cases(
                rng, "/api/ping", "/", "/api/ping/", "/API/PING", None
            ),
            rng.choice([None, None, None, "", 'no "route"\nto host']),
        )
        for n in range(600)
    ]
    return requests + rng.choices(requests, k=40) + [requests[3]] * 300


def _random_log_line(rng: random.Random) -> str | None:
    def random_ping_line() -> str:
        invalid_times = [
            "2025-02-29 10:00:00",
            "2025-03-01 24:00:00",
            "2025-03-01 10:00:60",
            "0000-01-01 10:00:00",
        ]
        boundary_times = [
            "2024-02-29 23:59:59",
            "0001-01-01 00:00:00",
            "1582-10-10 01:00:00",
            "9999-12-31 23:00:00",
        ]
        logged_at = _sample_with_edge_cases(
            rng,
            f"{START + timedelta(minutes=rng.randrange(90))}",
            *invalid_times,
            *boundary_times,
            "2025-3-1 1:0:0",
        )
        return f"[{logged_at}] received /api/ping request"

    access_line = f'10.1.0.{rng.randrange(4)} - - [{START}] "GET {rng.choice(["/", "/api/ping"])} HTTP/1.1" 200 -'
    return rng.choice(
        [
            random_ping_line(),
            random_ping_line(),
            random_ping_line() + random_ping_line(),
            random_ping_line() + "\r",
            random_ping_line()[:-3],
            random_ping_line().upper(),
            access_line,
            None,
        ]
    )
