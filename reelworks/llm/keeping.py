"""Filter documents using keep/drop decisions computed on their compact keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.llm.frames import broadcast_if_small, document_key, store, row_struct
from reelworks.operators.dedupe import dedupe
from reelworks.operators.joins import semi_join, anti_join

_KEY_COLUMNS = ["doc_id", "text_key"]


def filter_by_document_key(
    docs: DataFrame, decisions_df: DataFrame, keep_condition: Column
) -> DataFrame:
    """Filter ``docs`` by ``keep_condition`` and deduplicate by document key, preserving all columns.

    ``decisions_df`` must hold the document key of every row. One row is kept per key if any row with that key
    meets the condition. Only rejected or duplicate keys are joined back to ``docs``.
    """
    per_key_df = decisions_df.groupBy(*_KEY_COLUMNS).agg(
        F.max(keep_condition).alias("stays"), F.count("*").alias("rows")
    )
    affected_df = store(per_key_df.where(~F.col("stays") | (F.col("rows") > 1)))
    keyed_df = docs.select(row_struct(docs), *document_key())
    result_df = anti_join(keyed_df, broadcast_if_small(affected_df), _KEY_COLUMNS)
    dup_keys_df = affected_df.where("stays")
    if not dup_keys_df.isEmpty():
        result_df = result_df.unionByName(
            dedupe(
                semi_join(keyed_df, dup_keys_df, _KEY_COLUMNS), _KEY_COLUMNS, ["doc_id"]
            )
        )
    return result_df.select("row.*")
