"""Column profiling for any table. Each profile takes a single pass and returns one row per column."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.functions.columns import (
    as_column,
    nan_to_null,
    is_missing,
    is_in_range,
    concat_matching_names,
)
from reelworks.functions.numbers import percentage, round_half_up
from reelworks.operators import sketches
from reelworks.operators.cleaning import CONVERTERS, missing_flags

DEFAULT_PERCENTILES = (5, 25, 50, 75, 95)

_SUMMARY_AGGREGATES = {
    "n": F.count,
    "mean": F.avg,
    "stddev": F.stddev_samp,
    "min": F.min,
    "max": F.max,
}


def column_profile(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return each column's ``data_type``, ``row_count``, ``missing_count`` and ``missing_pct``.

    Pass ``by`` to profile each group separately. Also supports streaming DataFrames.
    """
    return _with_missing_pct(
        _profile_columns(df, columns or df.columns, _missing_metrics, by)
    )


def map_profile(
    df: DataFrame, column: str, expected_keys: DataFrame | None = None
) -> DataFrame:
    """Compute :func:`column_profile` for the keys of a string map, counting an absent key as missing.

    Every ``column_name`` in ``expected_keys`` is included, even if no row has that key.
    """
    entries = df.select(F.explode(column).alias("column_name", "value"))
    key_counts = (
        (
            entries
            if expected_keys is None
            else entries.unionByName(expected_keys, allowMissingColumns=True)
        )
        .groupBy("column_name")
        .agg(F.count("value").alias("present"))
        .withColumn("row_count", _row_count(df))
    )
    missing_count = (F.col("row_count") - F.col("present")).alias("missing_count")
    return _with_missing_pct(
        key_counts.select(
            "column_name",
            F.lit("string").alias("data_type"),
            "row_count",
            missing_count,
        )
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count ``n``, ``mean``, sample ``stddev``, ``min`` and ``max``. NaNs are not skipped."""
    return _profile_columns(df, columns, _summary_metrics)


def full_profile(
    df: DataFrame, columns: Sequence[str], numeric_columns: Sequence[str]
) -> DataFrame:
    """Compute :func:`column_profile`, plus :func:`numeric_summary` for the ``numeric_columns`` subset, in one pass."""
    dtypes = dict(df.dtypes)
    null_summary = {
        alias: F.lit(None).cast("long" if alias == "n" else "double")
        for alias in _SUMMARY_AGGREGATES
    }

    def build_metrics(name: str) -> dict[str, Column]:
        column = as_column(name)
        return _missing_metrics(column, dtypes[name]) | (
            _summary_metrics(column, dtypes[name])
            if name in numeric_columns
            else null_summary
        )

    profile = _with_missing_pct(
        _aggregate_and_unpivot(df, {name: build_metrics(name) for name in columns})
    )
    return profile.select(
        "column_name",
        "data_type",
        "row_count",
        "missing_count",
        "missing_pct",
        *_SUMMARY_AGGREGATES,
    )


def quantile_profile(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = DEFAULT_PERCENTILES,
    relative_error: float = sketches.DEFAULT_RELATIVE_ERROR,
) -> DataFrame:
    """Return an ``estimate`` of each percentile (``percent``) over each column's ``n`` non-missing values."""

    def build_metrics(
        column: Column, data_type: str
    ) -> dict[str, sketches.TwoStageAggregate]:
        value = nan_to_null(column, data_type)
        ranks = [percentile / 100 for percentile in percentiles]
        return {
            "n": sketches.count(value),
            "estimates": sketches.quantile(value, ranks, relative_error),
        }

    profile = _profile_columns(
        df, columns, build_metrics, aggregate=sketches.aggregate_in_stages
    )
    by_percentile = profile.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percent")
    )
    return by_percentile.select(
        "column_name", "percent", "n", F.get("estimates", "index").alias("estimate")
    )


def distinct_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact ``present_count`` and approximate distinct count."""

    def build_metrics(
        column: Column, data_type: str
    ) -> dict[str, sketches.TwoStageAggregate]:
        value = nan_to_null(column, data_type)
        return {
            "present_count": sketches.count(value),
            "approx_distinct": sketches.distinct(value),
        }

    profile = _profile_columns(
        df, columns, build_metrics, aggregate=sketches.aggregate_in_stages
    )
    return profile.withColumn(
        "approx_distinct", F.least("approx_distinct", "present_count")
    )


def missing_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows per ``pattern``, the list of columns that are missing together."""
    counts = df.groupBy(
        concat_matching_names(missing_flags(df, columns)).alias("pattern")
    ).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.withColumn("row_pct", percentage("row_count", _row_count(df)))


def audit_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row with ``rows_before``, ``rows_after`` and ``rows_removed``."""
    counts = before.agg(F.count(F.lit(1)).alias("rows_before")).withColumn(
        "rows_after", _row_count(after)
    )
    return counts.withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def find_cast_failures(
    raw: DataFrame, target_types: Mapping[str, str], id_columns: Sequence[str]
) -> DataFrame:
    """Return ``id_columns``, ``column_name`` and ``raw_text`` for each string that would be cast to null."""
    failures = {
        name: F.when(CONVERTERS[target_type](name).isNull(), as_column(name))
        for name, target_type in target_types.items()
    }
    return _unpivot_violations(raw, id_columns, failures, "raw_text")


def find_out_of_range_values(
    df: DataFrame,
    ranges: Mapping[str, tuple[float | None, float | None]],
    id_columns: Sequence[str],
) -> DataFrame:
    """Return ``id_columns``, ``column_name`` and ``bad_value`` for each non-missing value outside its range."""
    missing = missing_flags(df, list(ranges))
    violations = {
        name: F.when(
            ~missing[name] & ~is_in_range(name, *bounds), as_column(name).cast("double")
        )
        for name, bounds in ranges.items()
    }
    return _unpivot_violations(df, id_columns, violations, "bad_value")


def _missing_metrics(column: Column, data_type: str) -> dict[str, Column]:
    row_count = F.count(F.lit(1))
    missing_count = F.count_if(is_missing(column, data_type))
    return {
        "data_type": F.lit(data_type),
        "row_count": row_count,
        "missing_count": missing_count,
    }


def _summary_metrics(column: Column, _: str) -> dict[str, Column]:
    return {
        alias: agg_func(column.cast("double"))
        for alias, agg_func in _SUMMARY_AGGREGATES.items()
    }


def _aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )


def _profile_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[Column, str], Mapping],
    by: Sequence[str] = (),
    aggregate: Callable[[DataFrame, Sequence[str], Mapping], DataFrame] = _aggregate,
) -> DataFrame:
    dtypes = dict(df.dtypes)
    return _aggregate_and_unpivot(
        df,
        {name: build_metrics(as_column(name), dtypes[name]) for name in columns},
        by,
        aggregate,
    )


def _aggregate_and_unpivot(
    df: DataFrame,
    metrics_by_column: Mapping[str, Mapping],
    by: Sequence[str] = (),
    aggregate: Callable[[DataFrame, Sequence[str], Mapping], DataFrame] = _aggregate,
) -> DataFrame:
    """Compute the metrics of all columns in one aggregation, then unpivot them to one row per column."""
    aggregates, row_structs = {}, []
    for index, (name, metrics) in enumerate(metrics_by_column.items()):
        aggregates |= {f"_{index}_{alias}": metric for alias, metric in metrics.items()}
        fields = [F.col(f"_{index}_{alias}").alias(alias) for alias in metrics]
        row_structs.append(F.struct(F.lit(name).alias("column_name"), *fields))
    return aggregate(df, by, aggregates).select(*by, F.inline(F.array(*row_structs)))


def _unpivot_violations(
    df: DataFrame,
    id_columns: Sequence[str],
    violations: Mapping[str, Column],
    value_as: str,
) -> DataFrame:
    unpivoted = df.unpivot(
        list(id_columns),
        [expr.alias(name) for name, expr in violations.items()],
        "column_name",
        value_as,
    )
    return unpivoted.where(F.col(value_as).isNotNull())


def _row_count(df: DataFrame) -> Column:
    return df.agg(F.count(F.lit(1))).scalar()


def _with_missing_pct(profile: DataFrame) -> DataFrame:
    return profile.withColumn(
        "missing_pct", round_half_up(percentage("missing_count", "row_count"), 2)
    )
