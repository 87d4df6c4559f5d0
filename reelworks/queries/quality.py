"""Queries that profile the catalog export and audit the effects of cleaning."""

from pyspark.sql import DataFrame, SparkSession

from reelworks import catalog
from reelworks.operators import cleaning, profiling
from reelworks.plans import duplicates, outliers, preparation, quality, repairs
from reelworks.queries.inputs import (
    load_raw_records,
    load_typed_records,
    load_usable_films,
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and missing-value statistics for each column."""
    return profiling.column_profile(
        load_typed_records(spark, data_dir), catalog.COLUMNS
    ).drop("row_count")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation and range of the four measures, before and after cleaning."""
    typed_records = load_typed_records(spark, data_dir)
    return quality.summary_before_and_after(
        typed_records, preparation.clean(typed_records)
    )


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate quantiles per measure, with at most 1% rank error."""
    return profiling.quantile_profile(
        load_typed_records(spark, data_dir), catalog.MEASURES
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each column."""
    return profiling.distinct_profile(
        load_typed_records(spark, data_dir), catalog.COLUMNS
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each combination of missing columns with its frequency."""
    return profiling.missing_patterns(
        load_typed_records(spark, data_dir), catalog.COLUMNS
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records retained and dropped by each of the three preparation pipelines."""
    return quality.cleaning_audit(load_typed_records(spark, data_dir))


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values that become null when cast."""
    return quality.cast_failures(load_raw_records(spark, data_dir))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return years, scores and counts that parse successfully but are outside the plausible range."""
    return quality.range_violations(load_typed_records(spark, data_dir))


def outlier_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies with an outlier score or collector-to-rater ratio, based on exact quartiles per decade."""
    return outliers.outlier_films(load_usable_films(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate IDs and the columns in which their records conflict."""
    return quality.duplicate_conflicts(load_typed_records(spark, data_dir))


def duplicate_film_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster movies listed under multiple IDs using transitive title matches."""
    return duplicates.duplicate_film_clusters(load_usable_films(spark, data_dir))


def token_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spelling variant of a genre or country with its canonical form."""
    return quality.token_variants(load_usable_films(spark, data_dir))


def imputation_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the shift in each genre's mean score caused by imputing with the global mean."""
    typed_records = load_typed_records(spark, data_dir)
    fill_score = cleaning.compute_fill_values(typed_records, mean=["rating_score"])[
        "rating_score"
    ]
    return quality.imputation_bias(preparation.usable_films(typed_records), fill_score)


def number_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose values for malformed but recoverable numeric strings, such as 7,5 or 1994年."""
    return repairs.propose_number_repairs(load_raw_records(spark, data_dir))


def consolidated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ID, filling missing values in the first record from its duplicates."""
    return repairs.consolidate_films(load_typed_records(spark, data_dir))


def normalized_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each movie's genres and countries to canonical spellings, dropping empty and duplicate entries."""
    return repairs.normalize_labels(load_usable_films(spark, data_dir))
