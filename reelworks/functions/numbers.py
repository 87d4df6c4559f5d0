"""Numeric parsing of dirty strings, rounding and bucketing."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelworks.functions.columns import ColumnOrName, as_column

_PADDING = r"[\x00-\x20]*"
_WITH_WHOLE_PART = rf"\A{_PADDING}[+-]?\d+(?:\.\d*)?{_PADDING}\z"
_WITHOUT_WHOLE_PART = rf"\A{_PADDING}[+-]?\.\d*{_PADDING}\z"

# The low-order bits of a floating-point sum depend on summation order. Pre-rounding to this many
# decimals keeps that error from changing how ties are rounded.
_PRE_ROUND_DECIMALS = 8

# Every finite double is an integer multiple of 2 ** _MIN_EXPONENT.
_MIN_EXPONENT = -1074


def to_int(text: ColumnOrName) -> Column:
    """Parse a plain decimal string as a 32-bit integer, truncating any fractional part.

    Exports often write 1994 as ``1994.0``, which ``try_cast`` alone would turn into null.
    Return null for exponents, separators, non-ASCII digits and overflow.
    """
    text = as_column(text)
    return F.when(
        text.rlike(_WITH_WHOLE_PART), F.substring_index(text, ".", 1).try_cast("int")
    ).when(text.rlike(_WITHOUT_WHOLE_PART), 0)


def register_to_int(spark: SparkSession) -> None:
    """Register the equivalent of :func:`to_int` as a temporary SQL function in this session."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION to_int(text STRING) RETURNS INT RETURN CASE
            WHEN text RLIKE r'{_WITH_WHOLE_PART}' THEN try_cast(substring_index(text, '.', 1) AS INT)
            WHEN text RLIKE r'{_WITHOUT_WHOLE_PART}' THEN 0
        END
    """)


def to_int_without_ansi(text: ColumnOrName) -> Column:
    """Parse like :func:`to_int` with ANSI mode off, where a plain cast differs only in trimming DEL."""
    text = as_column(text)
    return F.when(~text.contains("\x7f"), text.cast("int"))


def to_long(text: ColumnOrName) -> Column:
    """Parse optionally signed digits as a 64-bit integer. Return null for fractions, overflow and other text."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{_PADDING}[+-]?\d+{_PADDING}\z"), text.try_cast("long")
    )


def to_double(text: ColumnOrName) -> Column:
    """Parse a string as a double, accepting exponents, NaN and infinities. Return null for invalid input."""
    return as_column(text).try_cast("double")


def round_half_up(value: ColumnOrName, decimals: int) -> Column:
    """Round half away from zero, giving the same result regardless of summation order."""
    return F.round(F.round(as_column(value), _PRE_ROUND_DECIMALS), decimals)


def decompose_double(value: ColumnOrName) -> tuple[Column, Column]:
    """Factor a double exactly into a power-of-two scale and an integer mantissa below 2 ** 57.

    Summing mantissas per scale is lossless and reversible. An infinity has itself as scale and a mantissa of 1.
    """
    value = as_column(value)
    # Allow two bits beyond double precision, because log2 may round up to the next integer.
    exponent = F.greatest(F.floor(F.log2(F.abs(value))) - 54, F.lit(_MIN_EXPONENT))
    is_finite = F.abs(value) < float("inf")
    scale = F.when(is_finite, F.pow(2.0, exponent)).otherwise(value)
    return scale, F.when(is_finite, (value / scale).cast("long")).otherwise(1)


def bucket(value: ColumnOrName, width: int = 10) -> Column:
    """Round down to a multiple of ``width``: 1999 gives 1990 and -5 gives -10."""
    return F.floor(as_column(value) / width) * width


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(as_column(part) * 100.0, as_column(total))
