"""Type inference for string columns, based on all their values.

Each value is classified as an integer, a decimal or other text, and a column's type is inferred from the
counts. Counts are additive across tasks, files and deliveries, so no sampling is needed and even a single
late-arriving value of another type is never lost in a cast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.functions.columns import as_column, with_pushdown_barrier
from reelworks.functions.numbers import to_double, to_long

TYPE_COUNT_COLUMNS = ("integer_count", "decimal_count", "text_count")

_CONVERTERS = {"bigint": to_long, "double": to_double, "string": as_column}


def count_value_types(df: DataFrame) -> DataFrame:
    """Compute ``TYPE_COUNT_COLUMNS`` and ``inferred_type`` per ``column_name`` from non-null ``value`` strings.

    An integer is an optional sign and digits that fit in 64 bits. A decimal is any other string that parses
    as a double, including NaN and the infinities. Surrounding whitespace is ignored.
    """
    value = F.col("value")
    type_code = (
        F.when(to_long(value).isNotNull(), 0)
        .when(to_double(value).isNotNull(), 1)
        .when(value.isNotNull(), 2)
    )
    classified_df = df.select(
        "column_name", with_pushdown_barrier(type_code.alias("kind"))
    )
    counts = [
        F.count_if(F.col("kind") == index).alias(name)
        for index, name in enumerate(TYPE_COUNT_COLUMNS)
    ]
    return (
        classified_df.groupBy("column_name")
        .agg(*counts)
        .withColumn("inferred_type", _narrowest_type())
    )


def merge_type_counts(counts: DataFrame) -> DataFrame:
    """Merge separately computed :func:`count_value_types` results, such as one set per delivery."""
    merged = counts.groupBy("column_name").agg(
        *[F.sum(name).alias(name) for name in TYPE_COUNT_COLUMNS]
    )
    return merged.withColumn("inferred_type", _narrowest_type())


def type_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run :func:`count_value_types` on the given string columns in one scan. An empty table yields no rows."""
    return count_value_types(
        df.unpivot([], [as_column(name) for name in columns], "column_name", "value")
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Eagerly infer each column's type: ``bigint``, ``double``, or ``string`` for non-numeric text or no values."""
    inferred_types = (
        type_profile(df, columns).select("column_name", "inferred_type").collect()
        if columns
        else []
    )
    return dict.fromkeys(columns, "string") | dict(inferred_types)


def apply_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their inferred types. Columns inferred as strings or not in ``types`` are unchanged."""
    return df.select(
        *[
            _CONVERTERS[types.get(name, "string")](name).alias(name)
            for name in df.columns
        ]
    )


def _narrowest_type() -> Column:
    has_integers, has_decimals, has_text = (
        F.col(name) > 0 for name in TYPE_COUNT_COLUMNS
    )
    return (
        F.when(has_text, "string")
        .when(has_decimals, "double")
        .when(has_integers, "bigint")
        .otherwise("string")
    )
