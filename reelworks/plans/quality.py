"""Data quality checks on the crawled records, and audits of the effects of cleaning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelworks import catalog
from reelworks.functions.columns import nan_to_null
from reelworks.functions.numbers import to_int
from reelworks.functions.text import lower_case, strip_whitespace, tokens
from reelworks.operators import cleaning, profiling
from reelworks.operators.dedupe import find_conflicts
from reelworks.operators.joins import join_lookup
from reelworks.operators.lists import explode_labels, unpivot_lists
from reelworks.sources.scratch import materialize

PREPARATIONS = {
    "cleaned": catalog.CLEANING_REQUIRED_COLUMNS,
    "genre_base": catalog.GENRE_REQUIRED_COLUMNS,
    "analysis": catalog.ANALYSIS_REQUIRED_COLUMNS,
}


def summary_before_and_after(typed_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Compute summary statistics for the four measures before and after cleaning, labelled by ``stage``."""
    before, after = [
        profiling.numeric_summary(df, catalog.MEASURES).select(
            F.lit(stage).alias("stage"), "*"
        )
        for stage, df in (("before", typed_df), ("after", cleaned_df))
    ]
    return before.unionByName(after)


def cleaning_audit(
    typed_df: DataFrame, preparations: Mapping[str, Sequence[str]] = PREPARATIONS
) -> DataFrame:
    """Count the records each preparation keeps, and those it drops as incomplete or duplicate.

    A single pass counts complete records per id for all preparations, without running any of them.
    """
    counts_per_id = typed_df.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[
            F.count_if(cleaning.is_complete(typed_df, required)).alias(name)
            for name, required in preparations.items()
        ],
    )
    rows_before = F.coalesce(F.sum("_rows"), F.lit(0))

    def build_audit(name: str) -> Column:
        rows_complete = F.coalesce(F.sum(name), F.lit(0))
        rows_after = F.count_if(F.col(name) > 0)
        return F.struct(
            F.lit(name).alias("preparation"),
            rows_before.alias("rows_before"),
            (rows_before - rows_complete).alias("rows_incomplete"),
            (rows_complete - rows_after).alias("rows_repeated"),
            rows_after.alias("rows_after"),
            (rows_before - rows_after).alias("rows_removed"),
        )

    return counts_per_id.agg(
        F.array(*map(build_audit, preparations)).alias("audits")
    ).select(F.inline("audits"))


def rejection_reason() -> Column:
    """Return the reason a raw record fails validation, or null if it is valid."""
    return (
        F.when(to_int("movie_id").isNull(), "no_id")
        .when(F.col("title").isNull(), "no_title")
        .when(to_int("year").isNull(), "no_year")
    )


def rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return every record that cleaning drops, as raw text with the rejection ``reason``.

    For duplicates (reason ``repeat``), ``kept_src_order`` identifies the retained record.
    """
    validated = raw_df.withColumns(
        {"reason": rejection_reason(), "film": to_int("movie_id")}
    )
    valid_records = validated.where(F.col("reason").isNull())
    duplicate_ids = (
        valid_records.groupBy("film")
        .agg(
            F.min("src_order").alias("kept_src_order"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    duplicates = (
        join_lookup(valid_records, materialize(duplicate_ids), ["film"])
        .where(F.col("src_order") != F.col("kept_src_order"))
        .withColumn("reason", F.lit("repeat"))
    )
    rejected = duplicates.unionByName(
        validated.where(F.col("reason").isNotNull()), allowMissingColumns=True
    )
    return rejected.select("src_order", "reason", "kept_src_order", *catalog.COLUMNS)


def cast_failures(raw_df: DataFrame) -> DataFrame:
    """Return each raw value that silently casts to null, with its row count and first occurrence."""
    failures = profiling.find_cast_failures(
        raw_df, catalog.NUMERIC_TYPES, ["src_order"]
    )
    return failures.groupBy("column_name", "raw_text").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("src_order").alias("first_src_order"),
    )


def range_violations(
    typed_df: DataFrame,
    ranges: Mapping[str, tuple[float | None, float | None]] = catalog.VALID_RANGES,
) -> DataFrame:
    """Find numeric values outside their valid range. Cleaning keeps them, so they need manual review."""
    violations = profiling.find_out_of_range_values(
        typed_df, ranges, ["src_order", "movie_id"]
    )
    return violations.select("src_order", "column_name", "movie_id", "bad_value")


def duplicate_conflicts(typed_df: DataFrame) -> DataFrame:
    """Return the ids with duplicate records, and the columns in which those records conflict."""
    return find_conflicts(
        cleaning.drop_incomplete_rows(typed_df, ["movie_id"]),
        ["movie_id"],
        catalog.ATTRIBUTES,
    )


def token_variants(films: DataFrame) -> DataFrame:
    """Map each spelling of a genre or country to its label's most frequent spelling, ``usual_token``.

    Spellings share a label if they differ only in case and surrounding whitespace.
    """
    spellings = (
        unpivot_lists(films, [], catalog.MULTI_VALUE_COLUMNS)
        .select("column_name", F.explode(tokens("packed")).alias("token"))
        .groupBy("column_name", "token")
        .agg(F.count(F.lit(1)).alias("token_count"))
    )
    # The window holds one row per spelling, regardless of how often each occurs.
    label_window = Window.partitionBy(
        "column_name", lower_case(strip_whitespace("token"))
    )
    canonical_token = F.first("token").over(
        label_window.orderBy(F.desc("token_count"), "token")
    )
    return spellings.withColumn("usual_token", canonical_token).where(
        strip_whitespace("token") != ""
    )


def imputation_bias(films: DataFrame, fill_score: float) -> DataFrame:
    """Compare each genre's mean score before and after imputing missing scores with ``fill_score``."""
    labelled = cleaning.fill_missing(films, {"genres": catalog.PLACEHOLDERS["genres"]})
    score = nan_to_null("rating_score", "double")
    return (
        explode_labels(labelled, "genres", "genre")
        .groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.count_if(score.isNull()).alias("filled_count"),
            F.avg(score).alias("avg_observed"),
            F.avg(F.coalesce(score, F.lit(fill_score))).alias("avg_filled"),
        )
    )
