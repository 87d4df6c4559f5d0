"""Format conversations as training text with a loss mask, using only native Spark expressions.

Each conversation's turns are collected and sorted, consecutive turns with the same role are merged
into a block, and the blocks are concatenated::

    <|turn|>user<|text|>Hello<|more|>Anyone there?<|end|>
    <|turn|>assistant<|text|>Yes.<|end|>

Control strings in a role or text are escaped by inserting a backslash after the first character, even if
backslashes are already there. All other text is unchanged, so :func:`parse_turns` restores every turn exactly.
"""

import re
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.functions.columns import with_pushdown_barrier
from reelworks.llm.frames import ceil_div, store, text_or_empty
from reelworks.operators.joins import semi_join, anti_join
from reelworks.operators.sequences import add_row_numbers

TURN = "<|turn|>"
TEXT = "<|text|>"
MORE = "<|more|>"
END = "<|end|>"

# This template's markers, plus the special tokens of common tokenizers and chat templates.
CONTROL_STRINGS = (
    *(TURN, TEXT, MORE, END),
    *(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
        "<|im_start|>",
        "<|im_end|>",
    ),
)

DEFAULT_SEGMENT_TURNS = 1024

_SEGMENT_COLUMNS = ("conv_id", "segment", "is_split")
_ADJACENT_ROLE_COLUMNS = ("role_before", "role_after")
_CONTROL_START_PATTERN = "|".join(
    rf"{re.escape(s[0])}(?=\\*+{re.escape(s[1:])})" for s in CONTROL_STRINGS
)


def escape(text: Column) -> Column:
    """Escape all control strings in ``text``."""
    return F.regexp_replace(text, _CONTROL_START_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"({_CONTROL_START_PATTERN})\\", "$1")


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    segment_turns: int = DEFAULT_SEGMENT_TURNS,
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``text``) as ``conv_id``, ``segment``, ``text`` and ``loss_spans``.

    Spans are half-open code-point ranges covering the text of the roles in ``loss_roles``, excluding markers.
    A conversation normally produces one row, segment 0. One with more than ``segment_turns`` turns continues
    in segments 1, 2 and so on, so that no task or row has to hold all of it; its rows have ``is_split`` set.
    Concatenating the segments gives exactly the unsplit text, so a block may cross a segment boundary.

    Null roles and texts are treated as empty. Null turn numbers sort last, and ties are broken by role and
    text. Duplicate rows are kept as separate turns, rows with a null id form one conversation, and other
    columns are ignored. Long turns are never split or truncated, and empty input produces no rows.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    fields = (
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        role.alias("role"),
        text_or_empty().alias("text"),
    )
    entries = turns.select(
        F.col("conv_id").alias("conv_id"), F.struct(*fields).alias("entry")
    )
    sorted_turns = F.sort_array(F.collect_list("entry")).alias("turns")
    adjacent_roles = [F.max(name).alias(name) for name in _ADJACENT_ROLE_COLUMNS]
    segments = (
        _with_segments(entries, segment_turns)
        .groupBy(*_SEGMENT_COLUMNS)
        .agg(sorted_turns, *adjacent_roles)
    )
    texts = F.transform("turns", lambda turn: escape(turn.text)).alias("texts")
    rendered = F.transform(
        "blocks",
        lambda block: F.concat(
            block.opening, F.array_join(block.texts, MORE), block.closing
        ),
    )
    # The barriers ensure each array is computed once; inlined into a lambda, it would be recomputed for every turn.
    return (
        segments.where(F.size("turns") > 0)
        .select(
            *_SEGMENT_COLUMNS,
            *_ADJACENT_ROLE_COLUMNS,
            with_pushdown_barrier(F.col("turns.role").alias("roles"), texts),
        )
        .select(
            *_SEGMENT_COLUMNS,
            with_pushdown_barrier(
                _blocks(F.col("roles"), F.col("texts")).alias("blocks")
            ),
        )
        .select(
            *_SEGMENT_COLUMNS,
            "blocks",
            with_pushdown_barrier(
                _measure_turns(F.col("blocks"), loss_roles).alias("measures")
            ),
        )
        .select(
            *_SEGMENT_COLUMNS,
            F.array_join(rendered, "").alias("text"),
            _loss_spans(F.col("measures")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a complete formatted conversation into its original turns, an array of ``role`` and ``text`` structs."""

    def parse_block(block: Column) -> Column:
        role = unescape(F.substring_index(block, TEXT, 1))
        texts = F.split(
            F.substring_index(F.substring_index(block, TEXT, -1), END, 1),
            re.escape(MORE),
        )
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    return F.flatten(
        F.transform(
            F.array_remove(F.split(formatted, re.escape(TURN)), ""), parse_block
        )
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated without a separator.

    Seeking to a code point is a linear scan, so text with many spans is first bisected until each chunk has only a few.
    """

    def make_chunk(text: Column, offset: Column, spans: Column) -> Column:
        return F.struct(
            text.alias("text"), offset.alias("offset"), spans.alias("spans")
        )

    def split_chunk(chunk: Column) -> Column:
        mid = F.shiftright(F.size(chunk.spans), 1)
        split_pos = chunk.spans[mid].start
        right_spans = F.slice(chunk.spans, mid + 1, mid + 1)
        left_chunk = make_chunk(
            F.left(chunk.text, split_pos - chunk.offset),
            chunk.offset,
            F.slice(chunk.spans, 1, mid),
        )
        return F.array(
            left_chunk,
            make_chunk(
                F.substr(chunk.text, split_pos - chunk.offset + 1),
                split_pos,
                right_spans,
            ),
        )

    def extract_spans(chunk: Column) -> Column:
        return F.transform(
            chunk.spans,
            lambda span: chunk.text.substr(
                span.start - chunk.offset + 1, span.end - span.start
            ),
        )

    split_passes = F.array_repeat(F.lit(0), F.length(F.bin(F.size(loss_spans))) - 3)
    initial_chunks = F.array(make_chunk(formatted, F.lit(0), loss_spans))
    chunks = F.aggregate(
        split_passes,
        initial_chunks,
        lambda acc, _: F.flatten(F.transform(acc, split_chunk)),
    )
    return F.array_join(
        F.transform(F.flatten(F.transform(chunks, extract_spans)), unescape), ""
    )


def _with_segments(entries: DataFrame, segment_turns: int) -> DataFrame:
    """Assign turns to segments. Only long conversations get row numbers, range-partitioned across many tasks.

    A turn at a segment boundary also emits a row with its role and a null entry for the adjacent segment.
    """
    long_convs = store(
        entries.groupBy("conv_id").count().where(F.col("count") > segment_turns)
    )
    unsplit_columns = {"segment": F.lit(0).cast("long"), "is_split": F.lit(False)}
    unsplit_columns |= dict.fromkeys(_ADJACENT_ROLE_COLUMNS, F.lit(None).cast("string"))
    if long_convs.isEmpty():
        return entries.withColumns(unsplit_columns)
    numbered = add_row_numbers(
        semi_join(entries, long_convs, ["conv_id"]), ["entry"], ["conv_id"], "place"
    )
    position = F.col("place")
    role = F.col("entry.role")

    def assign_segment(
        df: DataFrame, target_position: Column, payload: Column
    ) -> DataFrame:
        segment = ceil_div(target_position, segment_turns) - 1
        return df.select(
            "conv_id", segment.alias("segment"), F.lit(True).alias("is_split"), payload
        )

    parts = [
        anti_join(entries, long_convs, ["conv_id"]).withColumns(unsplit_columns),
        assign_segment(numbered, position, F.col("entry")),
        assign_segment(
            numbered.where(position % segment_turns == 0),
            position + 1,
            role.alias("role_before"),
        ),
        assign_segment(
            numbered.where((position - 1) % segment_turns == 0),
            position - 1,
            role.alias("role_after"),
        ),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)


def _blocks(roles: Column, texts: Column) -> Column:
    """Group consecutive turns with the same ``role`` into blocks of ``texts`` with ``opening`` and ``closing`` markers."""
    num_turns = F.size(roles)
    boundaries = F.filter(
        F.sequence(F.lit(0), num_turns),
        lambda i: ~F.get(roles, i).eqNullSafe(F.get(roles, i - 1)),
    )

    def build_block(start: Column, end: Column) -> Column:
        role = roles[start]
        continues_previous = (start == 0) & (role == F.col("role_before"))
        continues_in_next = (end == num_turns) & (role == F.col("role_after"))
        return F.struct(
            role.alias("role"),
            F.slice(texts, start + 1, end - start).alias("texts"),
            F.when(continues_previous, MORE)
            .otherwise(F.concat(F.lit(TURN), escape(role), F.lit(TEXT)))
            .alias("opening"),
            F.when(continues_in_next, "").otherwise(END + "\n").alias("closing"),
        )

    return F.zip_with(
        F.array_remove(boundaries, num_turns),
        F.array_remove(boundaries, 0),
        build_block,
    )


def _measure_turns(blocks: Column, loss_roles: Sequence[str]) -> Column:
    """Return each turn's ``text`` and marker lengths, and whether it contributes to the loss (``learned``)."""

    def measure_block(block: Column) -> Column:
        return F.transform(
            block.texts,
            lambda text, i: F.struct(
                F.when(i == 0, F.length(block.opening))
                .otherwise(len(MORE))
                .alias("before"),
                F.length(text).alias("text"),
                F.when(i == F.size(block.texts) - 1, F.length(block.closing))
                .otherwise(0)
                .alias("after"),
                block.role.isin(*loss_roles).alias("learned"),
            ),
        )

    return F.flatten(F.transform(blocks, measure_block))


def _loss_spans(measures: Column) -> Column:
    def build_span(turn: Column, cumulative_length: Column) -> Column:
        end = cumulative_length - turn.after
        return F.when(
            turn.learned & (turn.text > 0),
            F.struct((end - turn.text).alias("start"), end.alias("end")),
        )

    lengths = F.transform(measures, lambda turn: turn.before + turn.text + turn.after)
    return F.array_compact(F.zip_with(measures, _prefix_sums(lengths), build_span))


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums with a Hillis-Steele scan (1986), which avoids an array copy per element."""

    def scan_step(sums: Column, power: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1), values, scan_step
    )
