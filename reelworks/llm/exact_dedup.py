"""Skew-resistant exact deduplication that avoids shuffling the largest duplicate groups.

A Misra-Gries sketch identifies candidate heavy-hitter digests. These are counted exactly, and their
surviving rows are broadcast so that their duplicates are resolved map-side. No remaining digest
accounts for more than about ``7 / capacity`` of the rows, so a regular shuffle is balanced.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space,
with null treated as empty. The row with the smallest ``doc_id`` in each group is kept; null ids sort
last. Exactly one row is kept even if ids or entire rows are duplicated. Empty input produces empty
output, and a very long text needs a few times its size in memory.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelworks.llm.frames import document_key, store, text_or_empty, row_struct
from reelworks.llm.keeping import filter_by_document_key
from reelworks.operators.sketches import TwoStageAggregate, aggregate_in_stages

# Number of counters in the sketch, which also caps the number of broadcast rows.
DEFAULT_CAPACITY = 10_000

# Match whitespace runs other than a single space, which needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]"


def text_digest() -> Column:
    """Return the hex SHA-256 digest of the ``text`` column after normalising whitespace."""
    return F.sha2(F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE, " "), 256)


def mark_exact_duplicates(
    docs: DataFrame, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Only digests are materialized and shuffled, never texts. Other columns are ignored.
    """
    grouped = _with_duplicate_groups(
        _compute_digests(docs, F.col("doc_id").alias("doc_id")), capacity
    )
    return grouped.select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Deduplicate ``docs``, preserving all columns. Surviving rows are selected using only digests.

    Duplicates of heavy hitters are dropped map-side; the remaining duplicates are dropped by document key.
    """
    grouped = _with_duplicate_groups(_compute_digests(docs, *document_key()), capacity)
    heavy_hitters = grouped.where("is_frequent AND kept").select(
        "doc_id", "text_key", "text_sha256"
    )
    survivors = F.broadcast(
        store(heavy_hitters.toDF("winner_id", "winner_key", "winner_digest"))
    )

    def drop_frequent_duplicates(df: DataFrame, digest: Column) -> DataFrame:
        # Use startswith: equality would make the digest a join key, computed for every text instead of only the matches.
        is_candidate = (F.col("text_key") == F.col("winner_key")) & ~F.col(
            "doc_id"
        ).eqNullSafe(F.col("winner_id"))
        return df.join(
            survivors,
            is_candidate & digest.startswith(F.col("winner_digest")),
            "left_anti",
        )

    rows = drop_frequent_duplicates(
        docs.select(row_struct(docs), *document_key(), "text"), text_digest()
    )
    return filter_by_document_key(
        rows.select("row.*"),
        drop_frequent_duplicates(grouped, F.col("text_sha256")),
        F.col("kept"),
    )


def find_heavy_hitters(digests: DataFrame, capacity: int) -> DataFrame:
    """Return up to ``capacity`` duplicated digests, including all heavy hitters, with exact ``group_size`` and ``winner``."""
    sketch_size = F.lit(capacity)
    # Spark's top-k sketch is the mergeable form of the Misra-Gries summary.
    sketch = TwoStageAggregate(
        F.call_function("approx_top_k_accumulate", F.col("text_sha256"), sketch_size),
        lambda partials: F.call_function("approx_top_k_combine", partials, sketch_size),
    )
    merged = aggregate_in_stages(
        digests.withColumn("table", F.lit(0)), ["table"], {"summary": sketch}
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("summary"), sketch_size)
    candidates = merged.select(F.inline(top_k)).select(
        F.col("item").alias("text_sha256")
    )
    exact_counts = (
        digests.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(
            F.count(F.lit(1)).alias("group_size"),
            F.min(_dedup_sort_key()).alias("winner"),
        )
    )
    return store(exact_counts.where(F.col("group_size") > 1))


def _with_duplicate_groups(digests: DataFrame, capacity: int) -> DataFrame:
    """Add ``group_size``, the group's surviving row (``winner``), and the ``is_frequent`` and ``kept`` flags."""
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, capacity))
    digest_window = Window.partitionBy("text_sha256")
    frequent = digests.join(heavy_hitters, "text_sha256").withColumn(
        "is_frequent", F.lit(True)
    )
    infrequent = digests.join(heavy_hitters, "text_sha256", "left_anti").withColumns(
        {
            "group_size": F.count(F.lit(1)).over(digest_window),
            "winner": F.min(_dedup_sort_key()).over(digest_window),
        }
    )
    combined = frequent.unionByName(infrequent.withColumn("is_frequent", F.lit(False)))
    return combined.withColumn("kept", F.col("row_id") == F.col("winner.row_id"))


def _compute_digests(docs: DataFrame, *keys: Column) -> DataFrame:
    row_id = F.monotonically_increasing_id().alias("row_id")
    return store(docs.select(*keys, text_digest().alias("text_sha256"), row_id))


def _dedup_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("has_no_id"), "doc_id", "row_id")
