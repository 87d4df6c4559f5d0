"""Small synthetic corpora and pure-Python reference implementations of the operators' text processing."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import collect_rows

SCHEMA = "doc_id long, text string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "draw",
    "size",
    "digest",
    "text_key",
    "text_sha256",
    "winner",
    "place",
    "guess",
    "a.b",
)


def generate_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def make_edge_case_documents() -> list[tuple]:
    """Return documents with null and duplicate IDs, duplicate rows, and null, empty, blank, Unicode and long texts."""
    long_text = " ".join(generate_words(random.Random(0), 30_000))
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "One",
        "one two",
        "one\x0btwo",
        "É é x 　 😀\r\n",
        "x" * 20_000,
        long_text,
    ]
    duplicates = [
        (None, "no id here"),
        (None, "no id here"),
        (None, None),
        (3, "same id, other text"),
        (5, "one two"),
    ]
    return [
        *enumerate(texts),
        *duplicates,
        (-(2**63), "least"),
        (2**63 - 1, long_text + " end"),
    ]


def create_df(spark, rows, schema: str = SCHEMA, partitions: int = 3):
    """Create a DataFrame from ``rows`` with at most ``partitions`` partitions."""
    return spark.createDataFrame(rows, schema).coalesce(partitions)


def with_clashing_columns(docs_df):
    return docs_df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS]
    )


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(Path(data_dir) / f"{table}.parquet", columns=list(columns))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def get_shingles(words: list[str], width: int) -> frozenset:
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def nulls_last(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0
