"""Recover values that cleaning would discard, using only the crawled data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks import catalog
from reelworks.functions.columns import is_in_range
from reelworks.functions.numbers import to_double
from reelworks.functions.text import LIST_SEPARATOR, strip_whitespace
from reelworks.operators import cleaning
from reelworks.operators.joins import join_lookup
from reelworks.plans.preparation import explode_list_entries
from reelworks.plans.quality import cast_failures, token_variants
from reelworks.sources.scratch import materialize

# Number formats that fail to cast, each with the columns it applies to and a regex whose first
# capture group is the number. The first matching rule is used.
NOTATIONS = {
    "plain": (catalog.MEASURES, r"([0-9]+(?:\.[0-9]+)?)"),
    "year_suffix": (("year",), r"([0-9]{4})年"),
    "date": (("year",), r"([0-9]{4})[-/][0-9]{1,2}[-/][0-9]{1,2}"),
    "decimal_comma": (("rating_score",), r"([0-9]{1,2},[0-9]{1,2})"),
    "out_of_ten": (("rating_score",), r"([0-9]{1,2}(?:\.[0-9]+)?)/10"),
    "thousands": (catalog.COUNT_COLUMNS, r"([0-9]{1,3}(?:,[0-9]{3})+)"),
    "exponent": (catalog.COUNT_COLUMNS, r"([0-9]+(?:\.[0-9]+)?[eE][0-9]{1,2})"),
}

_FULL_WIDTH_DIGITS = "０１２３４５６７８９"
_DIGITS = "0123456789"
_MAX_INT = 2**31 - 1


def propose_number_repairs(raw_df: DataFrame) -> DataFrame:
    """Return the cast failures that parse to an in-range number, with the ``notation`` and ``repaired`` value.

    Proposals are for manual review and are never applied automatically. Each fits its column's data
    type, and ids are never repaired.
    """
    column = F.col("column_name")
    text = F.translate(strip_whitespace("raw_text"), _FULL_WIDTH_DIGITS, _DIGITS)

    def parse_notation(notation: str) -> Column:
        columns, pattern = NOTATIONS[notation]
        number = F.regexp_extract(text, rf"\A{pattern}\z", 1)
        value = to_double(
            F.replace(
                number, F.lit(","), F.lit("." if notation == "decimal_comma" else "")
            )
        )
        proposal = F.struct(F.lit(notation).alias("notation"), value.alias("repaired"))
        return F.when(column.isin(*columns) & (number != ""), proposal)

    in_valid_range = F.coalesce(
        *[
            F.when(column == name, is_in_range("repaired", *bounds))
            for name, bounds in catalog.VALID_RANGES.items()
        ]
    )
    is_integer = column.isin(
        *[name for name, dtype in catalog.NUMERIC_TYPES.items() if dtype == "int"]
    )
    fits_type = ~is_integer | (
        (F.col("repaired") % 1 == 0) & (F.col("repaired") <= _MAX_INT)
    )
    proposals = cast_failures(raw_df).select(
        "*", F.inline(F.array(F.coalesce(*map(parse_notation, NOTATIONS))))
    )
    return proposals.where(in_valid_range & fits_type).select(
        "column_name", "raw_text", "row_count", "notation", "repaired"
    )


def consolidate_films(typed_df: DataFrame) -> DataFrame:
    """Merge records into one row per id, taking the earliest non-missing value of each column.

    Keeping a single record would lose values found only in its duplicates. ``recovered_count`` is the
    number of columns missing from the id's first record and filled from a later one.
    """
    missing = cleaning.missing_flags(typed_df, catalog.ATTRIBUTES)
    sort_keys = {
        name: F.when(~missing[name], F.col("src_order")) for name in catalog.ATTRIBUTES
    }
    recovered_count = sum(
        F.coalesce((F.min(sort_keys[name]) > F.min("src_order")).cast("int"), F.lit(0))
        for name in sort_keys
    )
    return (
        cleaning.drop_incomplete_rows(typed_df, ["movie_id"])
        .groupBy("movie_id")
        .agg(
            *[F.min_by(name, sort_keys[name]).alias(name) for name in sort_keys],
            recovered_count.alias("recovered_count"),
        )
    )


def normalize_labels(films: DataFrame) -> DataFrame:
    """Normalize each film's genres and countries to their most frequent spelling.

    Labels are trimmed and deduplicated in their original order, so reports no longer count ``Drama``,
    ``drama`` and a padded ``Drama`` separately. A list with no labels becomes null.
    """
    films = materialize(films.select("movie_id", *catalog.MULTI_VALUE_COLUMNS))
    label_lookup = token_variants(films).select(
        "column_name", "token", strip_whitespace("usual_token").alias("label")
    )
    entries = join_lookup(
        explode_list_entries(films), materialize(label_lookup), ["column_name", "token"]
    )

    def concat_labels(name: str) -> Column:
        column_entries = F.collect_list(
            F.when(F.col("column_name") == name, F.struct("position", "label"))
        )
        text = F.array_join(
            F.array_distinct(F.sort_array(column_entries)["label"]), LIST_SEPARATOR
        )
        return F.when(text != "", text).alias(name)

    normalized = entries.groupBy("movie_id").agg(
        *map(concat_labels, catalog.MULTI_VALUE_COLUMNS)
    )
    return films.select("movie_id").join(normalized, "movie_id", "left")
