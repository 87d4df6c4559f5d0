"""Load the catalog export from a data directory at each stage of preparation."""

from pyspark.sql import DataFrame, SparkSession

from reelworks.plans import preparation
from reelworks.sources.tables import read_table


def load_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies_raw")


def load_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return preparation.cast_numeric_columns(load_raw_records(spark, data_dir))


def load_usable_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return preparation.usable_films(load_typed_records(spark, data_dir))


def load_analysis_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return preparation.analysis_base(load_typed_records(spark, data_dir))


def load_cleaned_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return preparation.clean(load_typed_records(spark, data_dir))
