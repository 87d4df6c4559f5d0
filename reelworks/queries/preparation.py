"""Queries for type casting, deduplication and imputation of the catalog export."""

from pyspark.sql import DataFrame, SparkSession

from reelworks.plans import preparation
from reelworks.queries.inputs import (
    load_analysis_films,
    load_cleaned_films,
    load_typed_records,
    load_usable_films,
)


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with numeric columns cast leniently; unparseable values become null."""
    return load_typed_records(spark, data_dir)


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by movie ID, keeping the earliest record intact and adding the record count per ID."""
    return preparation.get_earliest_records(load_typed_records(spark, data_dir))


def analysis_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete, non-imputed records used by all reports and register them as the ``movies`` view."""
    return preparation.register_movies_view(load_analysis_films(spark, data_dir))


def fill_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputation values: the mean score and the exact medians of both count columns."""
    return preparation.fill_statistics(load_typed_records(spark, data_dir))


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per usable movie, with all missing values filled."""
    return load_cleaned_films(spark, data_dir)


def impute_with_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in every record and list the columns that were imputed."""
    return preparation.impute_with_flags(load_typed_records(spark, data_dir))


def impute_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's score, imputing missing scores from movies of the same decade and primary genre."""
    return preparation.impute_by_group(load_usable_films(spark, data_dir))


def explode_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each movie's genres and countries into one row per entry."""
    return preparation.explode_list_entries(load_usable_films(spark, data_dir))
