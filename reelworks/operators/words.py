"""Word counts for text columns."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.functions.text import words
from reelworks.sources.scratch import materialize

# A frequent-items sketch with m slots and a load factor of 0.75 has an error of at most 3.5 / m of its input size.
_TRACKED_WORDS_PER_ERROR = 3.5 * 0.75


def count_words(df: DataFrame, column: str) -> DataFrame:
    """Return each ``word`` with its ``word_count``, unordered. Also supports streaming DataFrames."""
    return (
        _explode_words(df, column)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("word_count"))
    )


def count_words_and_documents(
    df: DataFrame, column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Count each word's occurrences (``word_count``) and the rows that contain it (``doc_count``) per key.

    Each row emits all its words followed by its distinct words, so both counts come from one shuffle
    that carries no row ids.
    """
    tokenized = df.select(*keys, words(column).alias("words"))
    exploded = tokenized.select(
        *keys,
        F.size("words").alias("occurrences"),
        F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
            "index", "word"
        ),
    )
    is_occurrence = F.col("index") < F.col("occurrences")
    return exploded.groupBy(*keys, "word").agg(
        F.count_if(is_occurrence).alias("word_count"),
        F.count_if(~is_occurrence).alias("doc_count"),
    )


def frequent_words(
    df: DataFrame, column: str, min_share: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Return every ``word`` that makes up at least ``min_share`` of all words, with its ``approx_count``.

    Each task sketches its partition in fixed memory and emits only its top words, so the cost is independent
    of vocabulary size. A partition's count for any word is off by at most ``error`` times its total word count,
    and the same relative bound holds for the sum. No word with a share below ``min_share - 2 * error`` is returned.
    """
    if not 0 < 2 * error < min_share:
        raise ValueError("error must be above 0 and less than half of min_share")
    # Split the error budget evenly between the sketch and the words dropped from each partition's top k.
    k = math.ceil(2 / error)
    max_items_tracked = math.ceil(2 * _TRACKED_WORDS_PER_ERROR / error)
    top_words = F.call_function(
        "approx_top_k", F.col("word"), F.lit(k), F.lit(max_items_tracked)
    )
    partition_stats = materialize(
        _explode_words(df, column)
        .groupBy(F.spark_partition_id().alias("task"))
        .agg(F.count(F.lit(1)).alias("words"), top_words.alias("leaders"))
    )
    return (
        partition_stats.select(F.inline("leaders").alias("word", "count"))
        .groupBy("word")
        .agg(F.sum("count").alias("approx_count"))
        .where(
            F.col("approx_count")
            >= partition_stats.agg(F.sum("words")).scalar() * (min_share - error)
        )
    )


def _explode_words(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.explode(words(column)).alias("word"))
