"""Parse CSV files into records and fields.

Spark's built-in CSV reader maps every file to the first file's header by position, and reads a file
with multiline fields in a single task. Headers vary between deliveries and a single file can hold
most of the data, so this module parses records with plain DataFrame operations. Large files are
chunked by :mod:`reelworks.sources.csv_blocks` using the same rules, so results do not depend on file size.

All readers return one row per record: ``file_id``, ``record_no`` (0 for the header), the raw ``record``,
the file's ``header``, and the ``positions`` of the requested columns in that header (1-based, or 0
if missing). A file with no records yields one row with a null ``record_no``, except for zero-byte
files, which Spark skips; see :func:`list_files`.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.operators.joins import join_lookup
from reelworks.sources.csv_blocks import explode_chunks, chunk_lines
from reelworks.sources.scratch import materialize

# Uncompressed files up to this size are parsed in a single task, which needs about 5x the file size in memory.
WHOLE_FILE_BYTES = 32 * 1024**2

# File extensions that Spark treats as compressed. The decompressed text can be arbitrarily large.
_COMPRESSED = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"

# A quote is special only at the start of a field, and a CR only before an LF. The quantifiers are
# possessive, so matching takes linear time and constant stack space regardless of field length.
_BYTE_ORDER_MARK = r"\x{FEFF}"
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED = rf'"{_INSIDE_QUOTES}"?'
_FIELD = rf"(?:{_QUOTED})?+[^,\r\n]*+(?:\r(?!\n|\z)[^,\r\n]*+)*+"
_RECORD = rf'(?!\A{_BYTE_ORDER_MARK}|\r?\n|\r?\z)(?:{_QUOTED})?+(?:[^"\r\n]++|(?<=,){_QUOTED}|"|\r(?!\n|\z))*+'

# These are SQL strings because building them with the Column API takes longer than reading a small directory.
# A field with a stray or unclosed quote is left unchanged.
_UNQUOTE = """f -> if(startswith(f, '"') AND endswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
# Exclude the file's trailing newline from an unterminated quoted field.
_STRIP_TRAILING_NEWLINE = "if(endswith({0}, chr(10)), left({0}, length({0}) - 1), {0})"


def parse_csv_texts(
    files_df: DataFrame, columns: Sequence[str] = (), num_partitions: int | None = None
) -> DataFrame:
    """Parse records from a DataFrame with one whole file per row (``file_id`` and ``csv_text``).

    If ``num_partitions`` is set, records are repartitioned before being split into fields,
    so that one large file does not cause a straggler task. This shuffles the record text.
    """
    record_arrays_df = files_df.select(
        "file_id", _records(F.col("csv_text")).alias("records")
    )
    with_header_df = record_arrays_df.select(
        "*",
        *_header_columns(_STRIP_TRAILING_NEWLINE.format("get(records, 0)"), columns),
    )
    records_df = with_header_df.selectExpr(
        "file_id",
        "header",
        "positions",
        "posexplode_outer(records) AS (record_no, record)",
    )
    records_df = (
        records_df.repartition(num_partitions, "file_id", "record_no")
        if num_partitions
        else records_df
    )
    return _select_record_columns(records_df, _STRIP_TRAILING_NEWLINE.format("record"))


def read_folder_records(
    spark: SparkSession,
    path: str | list[str],
    columns: Sequence[str] = (),
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read records from the UTF-8 files at ``path``, using each file's URI as its ``file_id``.

    Compressed files and files larger than ``whole_file_bytes`` are processed in parallel chunks.
    """
    file_id = F.col("_metadata.file_path").alias("file_id")
    needs_chunking = (F.col("_metadata.file_size") > whole_file_bytes) | F.col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED)
    files_df = spark.read.text(path, wholetext=True)
    records_df = parse_csv_texts(
        files_df.where(~needs_chunking).select(
            file_id, F.col("value").alias("csv_text")
        ),
        columns,
    )
    # Spark pushes metadata filters down to the file listing, so counting partitions opens no files.
    if not files_df.where(needs_chunking).rdd.getNumPartitions():
        return records_df

    lines_df = spark.read.text(path, lineSep="\n").where(needs_chunking)
    chunks_df, header_chunks_df = chunk_lines(
        lines_df.select(
            file_id, F.col("_metadata.file_block_start").alias("split"), "value"
        )
    )
    headers_df = materialize(
        explode_chunks(header_chunks_df).select(
            "file_id", *_header_columns("record", columns)
        )
    )
    return records_df.unionByName(
        _select_record_columns(
            explode_chunks(join_lookup(chunks_df, headers_df, ["file_id"]))
        )
    )


def list_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Return the ``file_id`` of every file at ``path``, including zero-byte files."""
    uris = spark.read.text(path).inputFiles()
    file_ids = pa.array([uri.replace(":///", ":/", 1) for uri in uris], pa.string())
    return spark.createDataFrame(pa.table({"file_id": file_ids}))


def split_fields(record_expr: str = "record", count: str | None = None) -> Column:
    """Split a record into field values, optionally only the first ``count``. Both arguments are SQL expressions.

    Most records have no quotes in those fields and are simply split on commas. The rest are unquoted
    by a single lambda, which also keeps the generated code small enough for the JVM to compile.
    """
    prefix_expr = record_expr
    quoted_fields_expr = f"regexp_extract_all(',' || {record_expr}, r',({_FIELD})', 1)"
    if count is not None:
        prefix_expr = f"substring_index({record_expr}, ',', {count})"
        quoted_fields_expr = f"slice({quoted_fields_expr}, 1, {count})"
    return F.expr(
        f"""if(contains({prefix_expr}, '"'), transform({quoted_fields_expr}, {_UNQUOTE}), split({prefix_expr}, ','))"""
    )


def _records(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def _header_columns(record_expr: str, columns: Sequence[str]) -> list[Column]:
    """Return expressions for the parsed ``header`` record and the ``positions`` of ``columns`` in it."""
    header = F.col("header")
    positions = F.array(*[F.array_position(header, name) for name in columns]).cast(
        "array<int>"
    )
    return [split_fields(record_expr).alias("header"), positions.alias("positions")]


def _select_record_columns(
    records_df: DataFrame, record_expr: str = "record"
) -> DataFrame:
    return records_df.selectExpr(
        "file_id",
        "bigint(record_no) record_no",
        f"{record_expr} record",
        "header",
        "positions",
    )
