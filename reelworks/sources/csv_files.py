"""Read, audit and write catalog CSV files, resolving columns from each file's header."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks import catalog
from reelworks.functions.columns import with_pushdown_barrier
from reelworks.sources.csv_records import (
    list_files,
    read_folder_records,
    parse_csv_texts,
    split_fields,
)
from reelworks.sources.tables import balanced_partition_count, is_parquet, read_parquet

EXTRA_FIELDS = "extra_fields"

# SQL template for the field at a 1-based position; null if the field is missing or empty.
_FIELD_AT = "if(get(fields, {0} - 1) <> '', get(fields, {0} - 1), NULL)"

# A table cell holds at most 2 GB. Once the input per core exceeds that, no single file can cause a straggler.
_SPLITS_IN_LARGEST_CELL = 16

# Input with more extra column names than this is assumed to have no header row and is rejected.
MAX_EXTRA_COLUMNS = 10_000

# About 200 MB of typical records, a good size for one task to read back.
DEFAULT_RECORDS_PER_FILE = 500_000


def read_records(
    spark: SparkSession, location: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read raw records from CSV files, or from a ``*.parquet`` table with one file per row."""
    if is_parquet(location):
        files_df = read_parquet(spark, location, "movie_files")
        return parse_csv_texts(
            files_df,
            columns,
            balanced_partition_count(files_df, up_to_waves=_SPLITS_IN_LARGEST_CELL),
        )
    return read_folder_records(spark, location, columns)


def read_catalog(
    spark: SparkSession,
    location: str,
    columns: Sequence[str] = catalog.COLUMNS,
    keep_extra: bool = False,
) -> DataFrame:
    """Read the CSV data records at ``location`` into string columns; see :func:`bind_columns`.

    Request only the columns you need: field splitting stops at the last requested column.
    """
    return bind_columns(
        filter_data_records(read_records(spark, location, columns)), columns, keep_extra
    )


def filter_data_records(records_df: DataFrame) -> DataFrame:
    """Filter out header rows, before or after :func:`bind_columns`."""
    return records_df.where(F.col("record_no") > 0)


def drop_repeated_headers(records_df: DataFrame) -> DataFrame:
    """Drop data records whose fields exactly match their file's header."""
    record = F.col("record")
    first_column_name = F.substring_index(F.get("header", 0), '"', 1)
    # Check for the first column name before splitting, so that most records short-circuit.
    is_repeated_header = (
        (F.col("record_no") > 0)
        & record.contains(first_column_name)
        & (split_fields() == F.col("header"))
    )
    return records_df.where(~F.coalesce(is_repeated_header, F.lit(False)))


def bind_columns(
    records_df: DataFrame,
    columns: Sequence[str] = catalog.COLUMNS,
    keep_extra: bool = False,
) -> DataFrame:
    """Parse raw records into ``file_id``, ``record_no`` and the string ``columns`` they were read with.

    Fields are mapped to columns using each file's header. Missing and empty fields are null.
    Extra columns can be listed in ``columns``; ``keep_extra`` returns all remaining ones in the
    ``extra_fields`` map, which avoids a schema discovery pass and column name collisions.
    """
    fields = split_fields(count=None if keep_extra else "array_max(positions)")
    field_columns = [
        F.expr(_FIELD_AT.format(f"positions[{index}]")).alias(name)
        for index, name in enumerate(columns)
    ]
    output_columns = [with_pushdown_barrier(*field_columns)]
    if keep_extra:
        records_df = records_df.withColumn("others", _extra_header_names(columns))
        extra_values = F.expr(
            f"transform(others, name -> {_FIELD_AT.format('int(array_position(header, name))')})"
        )
        output_columns.append(
            F.map_from_arrays("others", extra_values).alias(EXTRA_FIELDS)
        )
    return records_df.withColumn("fields", fields).select(
        *catalog.FILE_ORDER, *output_columns
    )


def extra_column_names(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct ``extra_fields`` keys of the parsed header rows as ``column_name``."""
    headers_df = parsed_df.where(F.col("record_no") == 0)
    return headers_df.select(
        F.explode(F.map_keys(EXTRA_FIELDS)).alias("column_name")
    ).distinct()


def resolve_extra_aliases(
    parsed_df: DataFrame, expected: Sequence[str] = ()
) -> dict[str, str]:
    """Map each name in ``expected`` and :func:`extra_column_names` to a unique column alias.

    Spark column names are case-insensitive, so underscores are appended to a name that differs from
    an earlier one only in case until it is unique. The empty name is handled the same way.
    """
    extra_names = [
        row.column_name
        for row in extra_column_names(parsed_df).take(MAX_EXTRA_COLUMNS + 1)
    ]
    if len(extra_names) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"the headers have more than {MAX_EXTRA_COLUMNS} further names"
        )
    used_names, aliases = {"", *catalog.COLUMNS}, {}
    for name in dict.fromkeys([*expected, *sorted(extra_names)]):
        aliases[name] = name
        while aliases[name].lower() in used_names:
            aliases[name] += "_"
        used_names.add(aliases[name].lower())
    return aliases


def extract_extra_columns(aliases: Mapping[str, str]) -> list[Column]:
    """Extract ``extra_fields`` entries as string columns, using aliases from :func:`resolve_extra_aliases`."""
    return [
        F.try_element_at(EXTRA_FIELDS, F.lit(name)).alias(alias)
        for name, alias in aliases.items()
    ]


def audit_files(
    spark: SparkSession, location: str, columns: Sequence[str] = catalog.COLUMNS
) -> DataFrame:
    """Check each file's header against ``columns`` and its field counts against its header, including empty files."""
    field_count_diff = F.size(split_fields()) - F.size("header")
    count_conditions = {
        "record_count": F.col("record_no") > 0,
        "short_records": field_count_diff < 0,
        "long_records": field_count_diff > 0,
    }
    counts_df = (
        read_records(spark, location)
        .groupBy("file_id", "header")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    if not is_parquet(location):
        counts_df = (
            list_files(spark, location)
            .join(counts_df, "file_id", "left")
            .fillna(0, list(count_conditions))
        )
    return (
        counts_df.withColumn("header", F.coalesce("header", F.array()))
        .withColumn(
            "absent_columns",
            F.array_join(
                F.sort_array(F.array_except(F.lit(list(columns)), "header")), ","
            ),
        )
        .withColumn(
            "unknown_columns",
            F.array_join(F.sort_array(_extra_header_names(columns)), ","),
        )
        .drop("header")
    )


def write_csv(
    df: DataFrame, path: str, records_per_file: int = DEFAULT_RECORDS_PER_FILE
) -> None:
    """Write a new directory of CSV files that round-trip through :func:`read_catalog`.

    The format does not distinguish empty strings from nulls, so empty strings are read back as null.
    """
    df.write.option("maxRecordsPerFile", records_per_file).csv(
        path,
        header=True,
        escape='"',
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _extra_header_names(columns: Sequence[str]) -> Column:
    return F.array_except("header", F.lit(list(columns)))
