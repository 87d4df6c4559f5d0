"""Load the catalogue's CSV files into one typed table whose schema is the union of all their columns."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks import catalog
from reelworks.functions.columns import as_column
from reelworks.jobs.reporting import as_text, log
from reelworks.operators import column_types
from reelworks.plans import preparation
from reelworks.sources import csv_files
from reelworks.sources.scratch import materialize, scratch_scope
from reelworks.sources.stored import StoredTable


@dataclass(frozen=True)
class TypeInferenceResult:
    """The stored ``records``, and a ``columns`` report of each column's type counts, inferred type and stored type."""

    records: DataFrame
    columns: DataFrame


def run(spark: SparkSession, source: str, output: str) -> TypeInferenceResult:
    """Infer column types from all records in ``source`` and write ``records`` and ``columns`` under ``output``.

    Catalogue columns keep their declared types, so the report shows where the data does not match the schema.
    Extra columns are cast to the inferred type, which fits all their values. Repeated header rows are
    skipped; all other records are written, including duplicates. The files are parsed only once.
    """
    records, columns = (
        StoredTable(spark, posixpath.join(output, name))
        for name in ("records", "columns")
    )
    with scratch_scope(spark):
        parsed = csv_files.drop_repeated_headers(
            csv_files.read_records(spark, source, catalog.COLUMNS)
        )
        bound = materialize(csv_files.bind_columns(parsed, keep_extra=True))
        type_counts = materialize(column_types.count_value_types(_values(bound)))
        aliases = {
            name: name for name in catalog.COLUMNS
        } | csv_files.resolve_extra_aliases(bound)
        inferred_types = dict(
            type_counts.select("column_name", "inferred_type").collect()
        )

        extra_aliases = {
            name: alias
            for name, alias in aliases.items()
            if name not in catalog.COLUMNS
        }
        raw_df = csv_files.filter_data_records(bound).select(
            *catalog.COLUMNS, *csv_files.extract_extra_columns(extra_aliases)
        )
        typed_df = column_types.apply_types(
            raw_df,
            {alias: inferred_types[name] for name, alias in extra_aliases.items()},
        )
        records.replace(preparation.cast_numeric_columns(typed_df))
        columns.replace(
            type_counts.join(
                _describe_stored_columns(records.read(), aliases), "column_name"
            )
        )
    log.info("Types of the columns\n%s", as_text(columns.read().orderBy("column_name")))
    return TypeInferenceResult(records.read(), columns.read())


def _values(bound: DataFrame) -> DataFrame:
    """Unpivot fields to ``column_name`` and ``value``. Header rows emit a null per column so that every column appears."""
    catalog_fields = F.map_from_arrays(
        F.lit(list(catalog.COLUMNS)), F.array(*catalog.COLUMNS)
    )
    fields = F.explode(F.map_concat(catalog_fields, csv_files.EXTRA_FIELDS)).alias(
        "column_name", "value"
    )
    is_present = F.col("value").isNotNull() | ~F.col("column_name").isin(
        *catalog.COLUMNS
    )
    value = F.when(F.col("record_no") > 0, F.col("value"))
    return (
        bound.select("record_no", fields)
        .where(is_present)
        .select("column_name", value.alias("value"))
    )


def _describe_stored_columns(df: DataFrame, aliases: dict[str, str]) -> DataFrame:
    types = dict(df.dtypes)
    stats_exprs = [
        F.struct(F.lit(name), F.lit(types[alias]), F.count(as_column(alias)))
        for name, alias in aliases.items()
    ]
    stats_df = df.agg(F.array(*stats_exprs).alias("rows")).select(F.inline("rows"))
    return stats_df.toDF("column_name", "stored_type", "stored_count")
