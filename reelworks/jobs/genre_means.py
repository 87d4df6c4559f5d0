"""Benchmark job that computes the top genres from CSV files, for comparing cluster sizes."""

import time
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from reelworks import catalog
from reelworks.jobs.reporting import log
from reelworks.plans import preparation, reports
from reelworks.sources.csv_files import read_catalog

_COLUMNS = (*catalog.GENRE_REQUIRED_COLUMNS, "rating_count")


@dataclass(frozen=True)
class TimedResult:
    """The ``genres`` sorted by descending count, and the end-to-end runtime in ``seconds``."""

    genres: DataFrame
    seconds: float


def get_top_genres(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` genres by film count, parsing the CSV records at ``source`` only as far as needed."""
    typed_df = preparation.cast_numeric_columns(read_catalog(spark, source, _COLUMNS))
    return reports.genre_means(preparation.genre_base(typed_df, catalog.FILE_ORDER), k)


def run(spark: SparkSession, source: str, k: int = 10) -> TimedResult:
    """Collect the ``k`` rows of :func:`get_top_genres` and log the elapsed time."""
    start_time = time.perf_counter()
    genres_df = get_top_genres(spark, source, k)
    arrow_table = pa.Table.from_pylist(
        [row.asDict() for row in genres_df.collect()], to_arrow_schema(genres_df.schema)
    )
    elapsed_seconds = time.perf_counter() - start_time
    log.info("Genre means took %.4f seconds", elapsed_seconds)
    return TimedResult(spark.createDataFrame(arrow_table), elapsed_seconds)
