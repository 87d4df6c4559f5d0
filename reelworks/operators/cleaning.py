"""Casting strings to numbers, dropping incomplete rows and imputing missing values."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.functions.columns import (
    as_column,
    nan_to_null,
    is_missing,
    concat_matching_names,
)
from reelworks.functions.numbers import to_double, to_int, to_int_without_ansi
from reelworks.operators.quantiles import approx_medians, exact_medians

CONVERTERS = {"int": to_int, "double": to_double}


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to ``int`` or ``double``. Unparseable values become null instead of raising an error.

    The result is the same in any session, but the cast is much faster with ANSI mode off.
    """
    is_ansi = df.sparkSession.conf.get("spark.sql.ansi.enabled").lower() == "true"
    converters = CONVERTERS if is_ansi else CONVERTERS | {"int": to_int_without_ansi}
    current_types = dict(df.dtypes)
    return df.withColumns(
        {
            name: converters[target_type](as_column(name).cast("string"))
            for name, target_type in types.items()
            if current_types[name] != target_type
        }
    )


def missing_flags(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return a predicate for each column that checks whether its value is null or NaN."""
    types = dict(df.dtypes)
    return {name: is_missing(name, types[name]) for name in columns}


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate that is true when none of ``columns`` is null or NaN."""
    return ~reduce(Column.__or__, missing_flags(df, columns).values())


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``."""
    return df.where(is_complete(df, columns))


def compute_fill_statistics(
    df: DataFrame,
    mean: Sequence[str] = (),
    median: Sequence[str] = (),
    relative_error: float = 0.0,
) -> DataFrame:
    """Return one row with ``<column>_mean`` and ``<column>_median``, using 0 for columns with no values.

    NaN is ignored. A median is always one of the column's values: the exact lower median or, if
    ``relative_error`` is above 0, an approximate median within that relative rank error.
    """
    if median and not relative_error:
        names = [
            *(f"{name}_mean" for name in mean),
            *(f"{name}_median" for name in median),
        ]
        stats = exact_medians(df, median, mean).toDF(*names)
        return stats.select(
            *[F.coalesce(as_column(name), F.lit(0)).alias(name) for name in names]
        )

    types = dict(df.dtypes)
    agg_exprs = {f"{name}_mean": F.avg(nan_to_null(name, types[name])) for name in mean}
    if median:
        stats = (
            approx_medians(df, median, relative_error).select(F.struct("*")).scalar()
        )
        agg_exprs |= {f"{name}_median": stats[name] for name in median}
    return df.agg(
        *[
            F.coalesce(value, F.lit(0)).alias(alias)
            for alias, value in agg_exprs.items()
        ]
    )


def compute_fill_values(
    df: DataFrame,
    mean: Sequence[str] = (),
    median: Sequence[str] = (),
    relative_error: float = 0.0,
) -> dict[str, float | int]:
    """Collect :func:`compute_fill_statistics` by column name, so that all later steps use the same fill values."""
    return dict(
        zip(
            [*mean, *median],
            compute_fill_statistics(df, mean, median, relative_error).first(),
            strict=True,
        )
    )


def fill_missing(
    df: DataFrame, values: Mapping[str, object], flags_as: str | None = None
) -> DataFrame:
    """Replace null and NaN with ``values``. ``flags_as`` adds a column listing each row's imputed columns."""
    missing = missing_flags(df, list(values))
    filled = {
        name: F.when(missing[name], F.lit(value)).otherwise(as_column(name))
        for name, value in values.items()
    }
    if flags_as is not None:
        filled[flags_as] = concat_matching_names(missing)
    return df.withColumns(filled)


def impute(
    df: DataFrame,
    mean: Sequence[str] = (),
    median: Sequence[str] = (),
    relative_error: float = 0.0,
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Impute missing values with the column mean or median, computed from ``stats_from`` (``df`` by default)."""
    return fill_missing(
        df,
        compute_fill_values(
            df if stats_from is None else stats_from, mean, median, relative_error
        ),
    )
