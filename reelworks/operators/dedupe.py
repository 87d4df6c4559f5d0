"""Deduplication by key and detection of conflicts between duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.functions.columns import ColumnOrName, as_column, concat_matching_names
from reelworks.operators.ranking import top_per_group

_DIGEST_LENGTH = 64


def dedupe(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Keep one whole row per key: the first by ``order_by``, or an arbitrary row if no order is given.

    Each task reduces a key to one row before the shuffle, so hot keys add no extra cost.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    return top_per_group(df, keys, order_by, 1, rank_as="_copy").drop("_copy")


def dedupe_and_count(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ascending ``order_by``, and add the key's row count as ``copies``."""
    non_key_cols = [as_column(name) for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys).agg(
        F.min_by(F.struct(*non_key_cols), F.struct(*order_by)).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return grouped.select(*keys, "_first.*", "copies")


def find_conflicts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the number of ``copies`` and distinct ``versions``, and the ``conflict_columns``, per duplicate key.

    Null equals null and NaN equals NaN. Identical rows are aggregated first, so that a hot key is
    partitioned by version, and long strings are replaced by their SHA-256 digest before the shuffle.
    """
    types = dict(df.dtypes)
    compare_cols = [
        _hash_if_long(name).alias(name) if types[name] == "string" else as_column(name)
        for name in columns
    ]
    versions = df.groupBy(*keys, *compare_cols).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(*keys)
        .agg(
            F.sum("_copies").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            concat_matching_names(
                {name: _has_multiple_values(as_column(name)) for name in columns}
            ).alias("conflict_columns"),
        )
        .where(F.col("copies") > 1)
    )


def _hash_if_long(name: str) -> Column:
    text = as_column(name)
    return F.when(F.octet_length(text) < _DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )


def _has_multiple_values(column: Column) -> Column:
    return (F.min(column) != F.max(column)) | F.count(column).between(
        1, F.count(F.lit(1)) - 1
    )
