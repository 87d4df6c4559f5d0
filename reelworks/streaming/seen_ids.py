"""Exact tracking of the IDs a stream has seen, using a sparse bitmap.

Each 64-bit ``word`` covers 64 consecutive IDs, and only non-zero words are stored. Sequential IDs
therefore take about one bit each, and sparse IDs little more than their own eight bytes.
Each task pre-aggregates its IDs into words before the shuffle, so heavily duplicated IDs add no
shuffle cost. A batch reads only the stored words near its own IDs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelworks.operators.dedupe import dedupe
from reelworks.sources.scratch import materialize
from reelworks.sources.sorted_tables import SortedTable
from reelworks.sources.stored import RetentionPolicy

_WORD_BITS = 6
_BITMAP_SCHEMA = StructType().add("word", "long").add("bits", "long")


@dataclass(frozen=True)
class NewIds:
    """The unseen IDs in ``batch``: the changed bitmap ``words``, with merged ``bits`` and newly set ``new_bits``."""

    batch: DataFrame
    column: str
    words: DataFrame

    def count(self) -> int:
        return self.words.agg(F.sum(F.bit_count("new_bits"))).first()[0] or 0

    def rows(self) -> DataFrame:
        """Return one row from the batch for each new ID."""
        deduped_df = dedupe(self.batch, [self.column])
        word_index, mask = _get_word_index_and_mask(deduped_df[self.column])
        return deduped_df.join(
            self.words,
            (word_index == self.words.word)
            & (self.words.new_bits.bitwiseAND(mask) != 0),
            "semi",
        )


class SeenIds:
    """A bitmap of seen IDs stored at ``path``. Rows with a null ID are never treated as new."""

    def __init__(
        self, spark: SparkSession, path: str, retention: RetentionPolicy | None = None
    ):
        self.table = SortedTable(spark, path, retention).create_if_absent(
            _BITMAP_SCHEMA, ["word"]
        )

    def new_in(self, batch_df: DataFrame, id_column: str) -> NewIds:
        """Find the unseen IDs in ``id_column`` without updating the stored bitmap."""
        word_index, mask = _get_word_index_and_mask(F.col(id_column))
        incoming_df = (
            batch_df.dropna(subset=[id_column])
            .groupBy(word_index.alias("word"))
            .agg(F.bit_or(mask).alias("arrived"))
        )
        incoming_df = materialize(incoming_df, self.table.spark)
        seen_bits = F.coalesce("bits", F.lit(0))
        merged_bits = seen_bits.bitwiseOR(F.col("arrived"))
        changed_df = incoming_df.join(
            self.table.look_up(incoming_df), "word", "left"
        ).where(merged_bits != seen_bits)
        words_df = changed_df.select(
            "word",
            merged_bits.alias("bits"),
            merged_bits.bitwiseXOR(seen_bits).alias("new_bits"),
        )
        return NewIds(batch_df, id_column, materialize(words_df))

    def remember(self, new_ids: NewIds) -> None:
        self.table.add(new_ids.words)


def _get_word_index_and_mask(ids: Column) -> tuple[Column, Column]:
    """Return each ID's word index and its single-bit mask within that word."""
    bit_offset = ids.bitwiseAND(2**_WORD_BITS - 1).cast("int")
    return F.shiftright(ids.cast("long"), _WORD_BITS), F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_offset
    )
