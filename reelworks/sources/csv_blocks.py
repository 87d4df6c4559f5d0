"""Detect record boundaries in CSV files that are read as lines by parallel tasks.

A task cannot tell whether its file split starts inside a quoted field, so it tracks both possible start states.
They usually converge after the first line with a quoted field, and from there record boundaries are unambiguous.
One summary row per split is then used to resolve the actual start state and the record offset (Ge et al.,
"Speculative Distributed CSV Data Parsing", SIGMOD 2019).

The text is scanned once and materialized once. It is divided into fragments wherever a record ends under either
start state. Adjacent fragments with the same flags are packed into one row (a chunk), so file name and join
overhead is per chunk rather than per record. Ambiguous, incomplete or potential header chunks are stored in a
separate ``edge`` column, so the steps that resolve them can skip reading the remaining text.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelworks.sources.scratch import materialize

# Match lines that end inside quotes, starting outside and inside respectively. Quotes only open at the start of a field.
_IN_QUOTES = r'(?:[^"]|"")*'
_REST_OF_FIELD = r'(?:[^",][^,]*)?,'
_UNCLOSED_QUOTE = rf'(?:(?:"{_IN_QUOTES}")?{_REST_OF_FIELD})*"{_IN_QUOTES}'
_ENDS_QUOTED = (
    rf"\A{_UNCLOSED_QUOTE}\z",
    rf'\A{_IN_QUOTES}(?:"{_REST_OF_FIELD}{_UNCLOSED_QUOTE})?\z',
)

# Spark reads batches of a few thousand rows, so each chunk must stay small.
_CHUNK_BYTES = 8 * 1024

# State of a chunk's first fragment, per start state. ``records`` counts records started in the split, including its own.
_QUOTE_STATE_FIELDS = {
    "records": "BIGINT",
    "begins_quoted": "BOOLEAN",
    "ends_quoted": "BOOLEAN",
}
_CHUNK_FIELDS = [
    *(
        "file_id STRING",
        "split BIGINT",
        "line BIGINT",
        "is_blank BOOLEAN",
        "is_last BOOLEAN",
    ),
    *("text ARRAY<STRING>", "edge ARRAY<STRING>"),
    *(
        f"{start_state}_{name} {data_type}"
        for start_state in ("outside", "inside")
        for name, data_type in _QUOTE_STATE_FIELDS.items()
    ),
]


def chunk_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return chunks of all records and of each file's first record, with ``file_id``, for :func:`explode_chunks`.

    ``lines`` must come directly from a scan, with ``file_id``, the ``split`` offset and each line's ``value``
    without its line feed. Only records that span a split or Arrow batch boundary need a shuffle to be reassembled.
    """
    chunks = materialize(lines.mapInArrow(_chunk_batches, ", ".join(_CHUNK_FIELDS)))
    resolved_state_exprs = [
        f"if(begins_inside, inside_{name}, outside_{name}) AS {name}"
        for name in _QUOTE_STATE_FIELDS
    ]
    resolved_chunks = chunks.join(
        materialize(_resolve_split_starts(chunks)), ["file_id", "split"]
    ).selectExpr("*", *resolved_state_exprs)
    numbered_chunks = resolved_chunks.where("begins_quoted OR NOT is_blank").selectExpr(
        "*",
        "records_before + records - 1 AS first_no",
        "begins_quoted OR ends_quoted AS crosses",
    )
    complete_chunks = numbered_chunks.where("NOT crosses").selectExpr(
        "file_id", "first_no", "coalesce(text, edge) run", "false is_open"
    )
    edge_chunks = numbered_chunks.where("edge IS NOT NULL")
    return complete_chunks.union(
        _merge_record_fragments(edge_chunks.where("crosses"))
    ), _merge_record_fragments(edge_chunks.where("first_no = 0"))


def explode_chunks(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per ``record``, stripping the line ending and adding ``record_no``."""
    strip_cr_expr = "string(left(binary(written), octet_length(written) - 1))"
    record_expr = f"make_valid_utf8(if(NOT is_open AND endswith(written, chr(13)), {strip_cr_expr}, written)) AS record"
    exploded = chunks.selectExpr("*", "posexplode(run) AS (place, written)")
    return exploded.selectExpr("*", "first_no + place AS record_no", record_expr)


def _merge_record_fragments(edge_chunks: DataFrame) -> DataFrame:
    """Merge each record's fragments into one chunk. ``is_open`` flags an unclosed quote at the end of the file."""
    record_expr = "array_join(flatten(sort_array(collect_list(struct(split, line, edge))).edge), chr(10))"
    is_open = F.bool_and("ends_quoted").alias("is_open")
    return edge_chunks.groupBy("file_id", "first_no").agg(
        F.expr(f"array({record_expr}) AS run"), is_open
    )


def _resolve_split_starts(chunks: DataFrame) -> DataFrame:
    """Resolve each split's initial quote state (``begins_inside``) and record offset (``records_before``).

    A split whose end state is independent of its start state resets the quote state; any other split preserves or
    toggles it. The start state is therefore the state at the last reset, inverted once for each later toggle.
    """
    last_state = F.expr(
        "max(struct(line, outside_records, outside_ends_quoted, inside_records, inside_ends_quoted)) AS last"
    )
    summaries = (
        chunks.where("is_last")
        .groupBy("file_id", "split")
        .agg(last_state)
        .selectExpr("file_id", "split", "last.*")
    )
    preceding_splits = (
        Window.partitionBy("file_id")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    toggle_count = F.expr(
        "count_if(outside_ends_quoted AND NOT inside_ends_quoted)"
    ).over(preceding_splits)
    last_reset_state = F.expr(
        "last(if(outside_ends_quoted = inside_ends_quoted, outside_ends_quoted != flipped, NULL), true)"
    )
    records_before = F.expr(
        "sum(if(begins_inside, inside_records, outside_records))"
    ).over(preceding_splits)
    return (
        summaries.withColumn("flipped", toggle_count % 2 == 1)
        .withColumn(
            "begins_inside",
            last_reset_state.over(preceding_splits).eqNullSafe(True)
            != F.col("flipped"),
        )
        .withColumn("records", records_before)
        .selectExpr(
            "file_id",
            "split",
            "begins_inside",
            "coalesce(records, 0) AS records_before",
        )
    )


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    split_key, split_state = None, None
    for batch in batches:
        file_indices = batch["file_id"].dictionary_encode().indices.to_numpy()
        split_starts = np.flatnonzero(
            np.diff(file_indices, prepend=-1)
            | np.diff(batch["split"].to_numpy(), prepend=-1)
        )
        for start, end in pairwise([*split_starts, len(batch)]):
            if split_key != (
                split_key := (
                    batch["file_id"][start].as_py(),
                    batch["split"][start].as_py(),
                )
            ):
                split_state = _SplitState()
            yield split_state.cut(batch[start:end])


class _SplitState:
    """Parser state for one split. Arrays have one row per start state: outside quotes, then inside quotes."""

    def __init__(self):
        self._lines = 0
        self._records = np.zeros((2, 1), np.int64)
        self._quoted = np.array([[False], [True]])

    def cut(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Join the split's next batch of lines into fragments and group the fragments into chunks.

        Under each start state, a multi-fragment chunk has one complete record per fragment or lies within one field.
        """
        lines = batch["value"]
        line_bytes = lines.cast(pa.large_binary())
        quoted_after = _compute_quote_states(line_bytes, self._quoted)
        quoted_before = np.hstack([self._quoted, quoted_after[:, :-1]])
        is_blank = np.asarray(
            pc.or_(pc.equal(line_bytes, b""), pc.equal(line_bytes, b"\r"))
        )
        record_counts = self._records + np.cumsum(~quoted_before & ~is_blank, axis=1)

        offsets = np.r_[
            0, np.flatnonzero(~quoted_after[:, :-1].all(axis=0)) + 1, len(lines)
        ]
        first_lines = offsets[:-1]
        last_lines = offsets[1:] - 1
        fragments = pc.binary_join(
            pa.ListArray.from_arrays(offsets, lines), pa.scalar("\n", lines.type)
        )
        record_numbers = record_counts[:, first_lines]
        begins_quoted = quoted_before[:, first_lines]
        ends_quoted = quoted_after[:, last_lines]
        edge_flags = np.vstack([begins_quoted, ends_quoted, record_numbers <= 1])
        line_flags = np.vstack([is_blank[first_lines], last_lines == len(lines) - 1])

        size_buckets = np.cumsum(pc.binary_length(fragments)) // _CHUNK_BYTES
        chunk_starts = np.flatnonzero(
            np.diff(np.vstack([edge_flags, line_flags, size_buckets]), prepend=-1).any(
                axis=0
            )
        )
        chunks = pa.ListArray.from_arrays(
            np.r_[chunk_starts, len(fragments)], fragments
        )
        is_edge = edge_flags[:, chunk_starts].any(axis=0)
        columns = [
            *batch.select(["file_id", "split"]).take(chunk_starts).columns,
            self._lines + first_lines[chunk_starts],
            *line_flags[:, chunk_starts],
            *(
                chunks.take(pa.array(np.arange(len(chunks)), mask=null_mask))
                for null_mask in (is_edge, ~is_edge)
            ),
            *(
                values[start_state, chunk_starts]
                for start_state in range(2)
                for values in (record_numbers, begins_quoted, ends_quoted)
            ),
        ]
        self._lines, self._records, self._quoted = (
            self._lines + len(lines),
            record_counts[:, -1:],
            quoted_after[:, -1:],
        )
        return pa.record_batch(columns, [field.split()[0] for field in _CHUNK_FIELDS])


def _compute_quote_states(lines: pa.Array, initial_states: np.ndarray) -> np.ndarray:
    """Return whether each line ends inside quotes. Like a split, a line resets, preserves or toggles the state."""
    has_quote = np.asarray(pc.match_substring_regex(lines, '"'))
    lines_with_quotes = lines.filter(has_quote)
    from_outside = np.zeros(len(lines), bool)
    from_inside = np.ones(len(lines), bool)
    for ends_quoted, pattern in zip(
        (from_outside, from_inside), _ENDS_QUOTED, strict=True
    ):
        ends_quoted[has_quote] = np.asarray(
            pc.match_substring_regex(lines_with_quotes, pattern)
        )
    toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset_index = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(lines)), -1)
    )
    return (
        np.where(
            last_reset_index < 0,
            initial_states,
            (from_outside ^ toggle_parity)[last_reset_index],
        )
        ^ toggle_parity
    )
