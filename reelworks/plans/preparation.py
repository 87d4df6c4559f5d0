"""Clean and deduplicate crawled records to one row per film.

Every preparation drops incomplete records before deduplicating, so a film whose first record is
invalid is represented by its first usable one. Only cleaning fills missing values: reports never
read imputed data.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks import catalog
from reelworks.functions.columns import as_column, with_pushdown_barrier, nan_to_null
from reelworks.functions.numbers import bucket
from reelworks.functions.text import leading_token, tokens
from reelworks.operators import cleaning
from reelworks.operators.dedupe import dedupe, dedupe_and_count
from reelworks.operators.joins import join_lookup
from reelworks.operators.lists import unpivot_lists
from reelworks.sources.scratch import materialize


def cast_numeric_columns(raw_df: DataFrame) -> DataFrame:
    """Leniently cast the numeric columns present in ``raw_df``; all other columns pass through."""
    return cleaning.cast_columns(
        raw_df,
        {
            name: dtype
            for name, dtype in catalog.NUMERIC_TYPES.items()
            if name in raw_df.columns
        },
    )


def filter_complete_records(typed_df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Keep the records that have a value in every ``required`` column."""
    numeric_columns = [name for name in required if name in catalog.NUMERIC_TYPES]
    other_columns = [
        as_column(name) for name in typed_df.columns if name not in numeric_columns
    ]
    with_barrier = typed_df.select(
        *other_columns, with_pushdown_barrier(*numeric_columns)
    )
    return cleaning.drop_incomplete_rows(with_barrier, required).select(
        *map(as_column, typed_df.columns)
    )


def dedupe_films(
    typed_df: DataFrame,
    required: Sequence[str],
    order_by: Sequence[str] = catalog.EXPORT_ORDER,
) -> DataFrame:
    """Return each film's earliest record that has a value in every ``required`` column."""
    return dedupe(
        filter_complete_records(typed_df, required), ["movie_id"], order_by
    ).drop(*order_by)


def usable_films(
    typed_df: DataFrame, order_by: Sequence[str] = catalog.EXPORT_ORDER
) -> DataFrame:
    """Return deduplicated films that have an id, a title and a year."""
    return dedupe_films(typed_df, catalog.CLEANING_REQUIRED_COLUMNS, order_by)


def genre_base(
    typed_df: DataFrame, order_by: Sequence[str] = catalog.EXPORT_ORDER
) -> DataFrame:
    """Return deduplicated films that have an id, a title, a year, a score and genres."""
    return dedupe_films(typed_df, catalog.GENRE_REQUIRED_COLUMNS, order_by)


def analysis_base(
    typed_df: DataFrame, order_by: Sequence[str] = catalog.EXPORT_ORDER
) -> DataFrame:
    """Return the input for all reports: like :func:`genre_base`, but also requiring countries."""
    return dedupe_films(typed_df, catalog.ANALYSIS_REQUIRED_COLUMNS, order_by)


def get_earliest_records(
    typed_df: DataFrame, order_by: Sequence[str] = catalog.EXPORT_ORDER
) -> DataFrame:
    """Return the earliest record per id, even if incomplete, with the id's record count as ``copies``."""
    earliest = dedupe_and_count(
        filter_complete_records(typed_df, ["movie_id"]), ["movie_id"], order_by
    )
    return earliest.select(*catalog.COLUMNS, *order_by, "copies")


def fill_statistics(typed_df: DataFrame, relative_error: float = 0.0) -> DataFrame:
    """Compute the mean score and the median of both counts, including duplicate and rejected records.

    The counts use the median because a few very popular films would heavily skew their mean.
    """
    return cleaning.compute_fill_statistics(
        typed_df, ["rating_score"], catalog.COUNT_COLUMNS, relative_error
    )


def fill_values(typed_df: DataFrame, relative_error: float = 0.0) -> dict[str, object]:
    """Return the fill value for each column: :func:`fill_statistics` plus the text placeholders."""
    return (
        cleaning.compute_fill_values(
            typed_df, ["rating_score"], catalog.COUNT_COLUMNS, relative_error
        )
        | catalog.PLACEHOLDERS
    )


def clean(
    typed_df: DataFrame,
    order_by: Sequence[str] = catalog.EXPORT_ORDER,
    fills: Mapping[str, object] | None = None,
) -> DataFrame:
    """Return one row per usable film, imputing missing values from ``fills`` (default: exact :func:`fill_values`)."""
    return cleaning.fill_missing(
        usable_films(typed_df, order_by), fills or fill_values(typed_df)
    )


def impute_with_flags(typed_df: DataFrame) -> DataFrame:
    """Impute missing values and list the affected columns in ``filled_columns``. No records are dropped."""
    return cleaning.fill_missing(
        typed_df, fill_values(typed_df), flags_as="filled_columns"
    )


def impute_by_group(films: DataFrame) -> DataFrame:
    """Return each film's score, imputing missing ones from films of the same decade and first-listed genre.

    ``score_source`` is ``own`` for an observed score, ``group`` for the group mean or ``overall`` for the overall mean.
    """
    group_keys = ["decade", "genre"]
    scores = materialize(
        films.select(
            "movie_id",
            bucket("year").alias("decade"),
            leading_token("genres").alias("genre"),
            nan_to_null("rating_score", "double").alias("score"),
        )
    )
    rated = scores.where(F.col("score").isNotNull())
    group_means = (
        rated.where(F.col("genre").isNotNull())
        .groupBy(*group_keys)
        .agg(F.avg("score").alias("group_mean"))
    )
    overall_mean = rated.agg(F.coalesce(F.avg("score"), F.lit(0.0))).scalar()

    imputed = join_lookup(
        scores.where(F.col("score").isNull()), group_means, group_keys, "left"
    ).select(
        "movie_id",
        F.coalesce("group_mean", overall_mean).alias("rating_score"),
        F.when(F.col("group_mean").isNull(), "overall")
        .otherwise("group")
        .alias("score_source"),
    )
    observed = rated.select(
        "movie_id",
        F.col("score").alias("rating_score"),
        F.lit("own").alias("score_source"),
    )
    return observed.unionByName(imputed)


def explode_list_entries(films: DataFrame) -> DataFrame:
    """Explode each film's genres and countries into one row per raw entry, with its 1-based ``position``."""
    lists = unpivot_lists(films, ["movie_id"], catalog.MULTI_VALUE_COLUMNS)
    entries = lists.select(
        "movie_id",
        "column_name",
        F.posexplode(tokens("packed")).alias("position", "token"),
    )
    return entries.withColumn("position", F.col("position") + 1)


def register_movies_view(films: DataFrame) -> DataFrame:
    """Register ``films`` as the temporary view ``movies``."""
    films.createOrReplaceTempView(catalog.VIEW_NAME)
    return films


def run_sql(
    films: DataFrame, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run Spark SQL with ``films`` registered as ``movies``, binding ``parameters`` to its ``:name`` markers."""
    return register_movies_view(films).sparkSession.sql(
        statement, dict(parameters or {})
    )
