"""Profile the catalogue's CSV files, clean them, and report what cleaning changed."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks import catalog
from reelworks.jobs.concurrency import map_concurrently
from reelworks.jobs.reporting import as_text, log
from reelworks.operators import profiling
from reelworks.operators.ranking import preview
from reelworks.plans import preparation
from reelworks.sources.csv_files import (
    EXTRA_FIELDS,
    bind_columns,
    filter_data_records,
    extra_column_names,
    read_records,
)
from reelworks.sources.scratch import materialize, new_scratch_path
from reelworks.sources.stored import StoredTable

TITLES = {
    "sample_before": "Records before cleaning",
    "columns": "Missing values and measures before and after cleaning",
    "row_counts": "Rows before and after cleaning",
    "sample_after": "Films after cleaning",
}


@dataclass(frozen=True)
class CleaningResult:
    """The cleaned ``films``, the fill values used for imputation, and the reports keyed as in ``TITLES``."""

    films: DataFrame
    fills: dict[str, object]
    reports: dict[str, DataFrame]


def run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    relative_error: float = 0.0,
) -> CleaningResult:
    """Clean the CSV files at ``source`` and log every report in full.

    If ``output`` is given, ``films`` and each report are written under it as tables of the same name.
    The files are parsed once; all reports read typed Parquet. Columns beyond the eleven in the schema are
    profiled and returned in ``extra_fields``. Medians are exact by default, so imputation is deterministic;
    set ``relative_error`` above 0 to use approximate medians.
    """
    records_df = read_records(spark, source, catalog.COLUMNS)
    with_headers_df = materialize(
        preparation.cast_numeric_columns(bind_columns(records_df, keep_extra=True))
    )
    typed_df = filter_data_records(with_headers_df)
    fill_values = preparation.fill_values(typed_df, relative_error)
    output_dir = output or new_scratch_path(spark, "cleaned")

    def write_table(name: str, df: DataFrame) -> DataFrame:
        table = StoredTable(spark, posixpath.join(output_dir, name))
        table.replace(df)
        return table.read()

    films = write_table(
        "films", preparation.clean(typed_df, catalog.FILE_ORDER, fill_values)
    )
    extra_names_df = extra_column_names(with_headers_df)
    reports = {
        "sample_before": preview(typed_df),
        "columns": _build_column_report("before", typed_df, extra_names_df).union(
            _build_column_report("after", films, extra_names_df)
        ),
        "row_counts": profiling.audit_row_counts(typed_df, films),
        "sample_after": preview(films),
    }
    if output is not None:
        reports = map_concurrently(
            spark,
            lambda item: write_table(*item),
            {name: (name, df) for name, df in reports.items()},
        )
    log.info("Schema\n%s", typed_df.schema.treeString())
    log.info("Gaps are filled with %s", fill_values)
    for name, text in map_concurrently(spark, as_text, reports).items():
        log.info("%s\n%s", TITLES[name], text)
    return CleaningResult(films, fill_values, reports)


def _build_column_report(
    stage: str, df: DataFrame, extra_names_df: DataFrame
) -> DataFrame:
    catalog_profile_df = profiling.full_profile(df, catalog.COLUMNS, catalog.MEASURES)
    extra_profile_df = profiling.map_profile(df, EXTRA_FIELDS, extra_names_df)
    return catalog_profile_df.unionByName(
        extra_profile_df, allowMissingColumns=True
    ).select(F.lit(stage).alias("stage"), "*")
