"""Operators for exploding and unpivoting delimited string columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.functions.text import LIST_SEPARATOR, filled_tokens, labels, tokens


def explode_values(
    df: DataFrame,
    column: str,
    alias: str,
    separator: str = LIST_SEPARATOR,
    drop_empty: bool = False,
) -> DataFrame:
    """Explode a delimited list, keeping entries unchanged, including duplicates. A null list produces no rows."""
    tokenize = filled_tokens if drop_empty else tokens
    return df.withColumn(alias, F.explode(tokenize(column, separator)))


def explode_labels(
    df: DataFrame, column: str, alias: str, separator: str = LIST_SEPARATOR
) -> DataFrame:
    """Explode a delimited list into one row per distinct non-empty entry."""
    return df.withColumn(alias, F.explode(labels(column, separator)))


def explode_pairs(
    df: DataFrame, aliases: Mapping[str, str], separator: str = LIST_SEPARATOR
) -> DataFrame:
    """Explode the lists given as ``{column: alias}`` into each row's Cartesian product of non-empty entries."""
    for column, alias in aliases.items():
        df = explode_values(df, column, alias, separator, drop_empty=True)
    return df


def unpivot_lists(
    df: DataFrame, id_columns: Sequence[str | Column], columns: Sequence[str]
) -> DataFrame:
    """Unpivot list columns into rows with the ``column_name`` and its delimited string in ``packed``."""
    return df.unpivot(list(id_columns), list(columns), "column_name", "packed")
