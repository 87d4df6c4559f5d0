"""Prepare films from the catalogue's CSV files once and build the five standard reports."""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks import catalog
from reelworks.functions.numbers import register_to_int
from reelworks.jobs.concurrency import map_concurrently
from reelworks.jobs.reporting import report
from reelworks.operators.column_types import apply_types, infer_types
from reelworks.operators.sequences import add_row_numbers_presorted
from reelworks.plans import preparation, reports
from reelworks.sources import csv_files
from reelworks.sources.scratch import materialize
from reelworks.sources.stored import StoredTable

REPORTS = {
    "genre_stats": reports.genre_stats,
    "most_rated": reports.most_rated,
    "decade_trend": reports.decade_trend,
    "country_top_movies": reports.country_top_movies,
    "country_genre_stats": reports.country_genre_stats,
}

# These reports end in a limit, so their rows are already sorted in a single partition.
_TOP_N_REPORTS = ("genre_stats", "most_rated", "country_genre_stats")

_COMBINED_COLUMNS = (
    "report",
    "position",
    "genre",
    "country",
    "decade",
    "title",
    "year",
    "rating_score",
    "rating_count",
    "genres",
    "countries",
    "rank",
    "movie_count",
    "avg_rating",
    "avg_rating_count",
)


@dataclass(frozen=True)
class AnalysisResult:
    """The prepared ``films`` and the reports keyed by name, each with row numbers in ``position``."""

    films: DataFrame
    numbered: dict[str, DataFrame]

    @property
    def reports(self) -> dict[str, DataFrame]:
        """The reports, each sorted by ``position``."""
        return {name: df.orderBy("position") for name, df in self.numbered.items()}

    def combined(self) -> DataFrame:
        """Union an ``overview`` row containing the film count with all reports."""
        overview_df = self.films.agg(F.count(F.lit(1)).alias("movie_count")).withColumn(
            "position", F.lit(1)
        )
        report_dfs = [
            df.withColumn("report", F.lit(name))
            for name, df in {"overview": overview_df, **self.numbered}.items()
        ]
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs
        ).select(*_COMBINED_COLUMNS)


def prepare_films(spark: SparkSession, source: str) -> DataFrame:
    """Parse, deduplicate and materialize the complete film records in the CSV files at ``source``."""
    typed_df = preparation.cast_numeric_columns(csv_files.read_catalog(spark, source))
    return materialize(preparation.analysis_base(typed_df, catalog.FILE_ORDER))


def prepare_wide_films(
    spark: SparkSession, source: str, expected: Sequence[str] = (), typed: bool = False
) -> DataFrame:
    """Prepare films like :func:`prepare_films`, adding every extra column in any header or in ``expected``.

    Extra columns are strings. If ``typed`` is set, each is cast to the narrowest type that fits its values
    across all records, which costs one more pass. Repeated header rows are ignored.
    """
    records_df = csv_files.drop_repeated_headers(
        csv_files.read_records(spark, source, catalog.COLUMNS)
    )
    with_headers_df = materialize(
        preparation.cast_numeric_columns(
            csv_files.bind_columns(records_df, keep_extra=True)
        )
    )
    aliases = csv_files.resolve_extra_aliases(with_headers_df, expected)
    data_df = csv_files.filter_data_records(with_headers_df)
    extra_columns = csv_files.extract_extra_columns(aliases)
    films = preparation.analysis_base(data_df, catalog.FILE_ORDER).select(
        *catalog.COLUMNS, *extra_columns
    )
    return (
        apply_types(
            films, infer_types(data_df.select(extra_columns), list(aliases.values()))
        )
        if typed
        else films
    )


def run_sql(
    spark: SparkSession,
    source: str,
    statement: str,
    expected: Sequence[str] = (),
    typed: bool = False,
) -> DataFrame:
    """Run Spark SQL against the output of :func:`prepare_wide_films`, exposed as ``movies``.

    The statement can call ``to_int(text)`` to parse an extra column with the catalogue's integer parsing rules.
    """
    register_to_int(spark)
    return preparation.run_sql(
        prepare_wide_films(spark, source, expected, typed), statement
    )


def run(spark: SparkSession, source: str, output: str | None = None) -> AnalysisResult:
    """Analyse the CSV files at ``source``, writing each report as a table under ``output`` if given.

    The ``movies`` view stays registered, so later SQL queries use the same data as the reports.
    """
    films = preparation.register_movies_view(prepare_films(spark, source))
    report("Overview", reports.overview(films))
    result = AnalysisResult(
        films,
        map_concurrently(
            spark,
            partial(_build_ranked_report, films),
            {name: name for name in REPORTS},
        ),
    )
    if output is not None:
        for name, df in result.reports.items():
            StoredTable(spark, posixpath.join(output, name)).replace(df)
    return result


def _build_ranked_report(films: DataFrame, name: str) -> DataFrame:
    """Materialize a report with row numbers in ``position``."""
    sorted_df = REPORTS[name](films)
    if name in _TOP_N_REPORTS:
        ranked_df = materialize(
            sorted_df.withColumn("position", F.monotonically_increasing_id() + 1)
        )
    else:
        ranked_df = add_row_numbers_presorted(sorted_df, name="position")
    return ranked_df.select(F.col("position").cast("int"), *sorted_df.columns)
