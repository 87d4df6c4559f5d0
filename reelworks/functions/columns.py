"""Helpers for column references and predicates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

_FLOATING_TYPES = ("double", "float")


def as_column(column: ColumnOrName) -> Column:
    """Return a Column, quoting names because CSV headers may contain dots or backticks."""
    if isinstance(column, Column):
        return column
    return F.col("`" + column.replace("`", "``") + "`")


def with_pushdown_barrier(*columns: ColumnOrName) -> Column:
    """Wrap ``columns`` in a generator so that downstream filters do not recompute them.

    Predicate pushdown inlines a projected expression into every filter on it, but stops at generator output.
    """
    return F.inline(F.array(F.struct(*map(as_column, columns))))


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Return a 64-bit hash of all columns. Unlike Spark's built-in, it encodes null positions and supports maps."""
    hash_inputs = []
    for name, data_type in df.dtypes:
        column = as_column(name)
        is_nested = data_type.startswith(("array", "map", "struct", "variant"))
        hash_inputs += [column.isNull(), column.cast("string") if is_nested else column]
    return F.xxhash64(F.lit(seed).cast("long"), *hash_inputs)


def is_missing(column: ColumnOrName, data_type: str) -> Column:
    """Check for null, or NaN in a floating-point column. Zero and blank strings do not count as missing."""
    column = as_column(column)
    return (
        column.isNull() | F.isnan(column)
        if data_type in _FLOATING_TYPES
        else column.isNull()
    )


def nan_to_null(column: ColumnOrName, data_type: str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    column = as_column(column)
    return F.when(~F.isnan(column), column) if data_type in _FLOATING_TYPES else column


def is_in_range(column: ColumnOrName, low: float | None, high: float | None) -> Column:
    """Check whether a number is within an inclusive range. A bound of None means unbounded."""
    return as_column(column).between(
        float("-inf") if low is None else low, float("inf") if high is None else high
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the true conditions, or an empty string if there are none."""
    return F.concat_ws(
        ",", *[F.when(conditions[name], name) for name in sorted(conditions)]
    )
