"""Queries that read the catalog's CSV files."""

from pyspark.sql import DataFrame, SparkSession

from reelworks import catalog
from reelworks.jobs import analysis, cleaning, genre_means, typed_records
from reelworks.sources import csv_files
from reelworks.sources.scratch import new_scratch_path
from reelworks.sources.tables import table_path

RUNTIME_BY_DECADE = """
    SELECT floor(year / 10) * 10 AS decade, count(*) AS movie_count,
           count(minutes) AS runtime_count, avg(minutes) AS avg_runtime
    FROM (SELECT year, to_int(runtime) AS minutes FROM movies)
    GROUP BY 1
"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV records as strings, with each record's source file and position."""
    return csv_files.read_catalog(spark, table_path(data_dir, "movie_files"))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file for missing or extra header columns and records with too few or too many fields."""
    return csv_files.audit_files(spark, table_path(data_dir, "movie_files"))


def movie_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job, which logs its reports, and return the cleaned movies."""
    return cleaning.run(spark, table_path(data_dir, "movie_files")).films.select(
        *catalog.COLUMNS
    )


def cleaning_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned movies and all cleaning reports, and return the before/after column report."""
    return cleaning.run(
        spark, table_path(data_dir, "movie_files"), new_scratch_path(spark, "cleaned")
    ).reports["columns"]


def csv_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie count and mean runtime per decade in SQL. Only some files have a ``runtime`` column."""
    return analysis.run_sql(
        spark,
        table_path(data_dir, "movie_files"),
        RUNTIME_BY_DECADE,
        expected=["runtime"],
    )


def csv_typing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all records to one typed table and return each column's inference stats, inferred type and stored type."""
    return typed_records.run(
        spark, table_path(data_dir, "movie_files"), new_scratch_path(spark, "typed")
    ).columns


def movie_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis job and return its overview and five reports in one table."""
    return analysis.run(spark, table_path(data_dir, "movie_files")).combined()


def genre_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the genre means job, which logs its elapsed time, and return the 10 largest genres."""
    return genre_means.run(spark, table_path(data_dir, "movie_files")).genres
