"""Null-safe joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the non-key columns of ``lookup_df``, which has few rows per key, onto ``df`` by ``keys``.

    No broadcast is forced: Spark chooses one if the lookup is under the broadcast threshold, and
    materializing the lookup makes its size known before ``df`` is shuffled. A larger lookup is
    shuffled and adaptive query execution splits the skewed partitions. This requires each side to have
    its own shuffle, which a freshly aggregated lookup would skip in a plain join but not in this one.
    """
    renamed_df, join_conditions = _prepare_null_safe_join(lookup_df, keys)
    return df.join(renamed_df, join_conditions, how).drop(*_key_aliases(keys).values())


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key occurs in ``other``."""
    return df.join(*_prepare_null_safe_join(other.select(*keys), keys), "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key does not occur in ``other``."""
    return df.join(*_prepare_null_safe_join(other.select(*keys), keys), "left_anti")


def _key_aliases(keys: Sequence[str]) -> dict[str, str]:
    return {key: f"_other_{key}" for key in keys}


def _prepare_null_safe_join(
    other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    aliases = _key_aliases(keys)
    return other.withColumnsRenamed(aliases), [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
