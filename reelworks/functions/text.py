"""Text tokenization and parsing of delimited strings."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelworks.functions.columns import ColumnOrName, as_column

LIST_SEPARATOR = "/"

# The characters that Python's str.split() treats as whitespace. Java's \s matches only six of them.
_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"


# Common Han characters. A term is an overlapping Han bigram or a run of other letters and digits.
_HAN = r"[\x{3400}-\x{9FFF}]"
_TERM = rf"(?=({_HAN}{{2}}|(?!{_HAN})[\p{{L}}\p{{N}}&&[^{_HAN}]]++))(?:{_HAN}|\1)"


def words(text: ColumnOrName) -> Column:
    """Split text on runs of Unicode whitespace, preserving case and punctuation."""
    return F.regexp_extract_all(as_column(text), F.lit(f"[^{_SPACE}]+"), 0)


def terms(text: ColumnOrName) -> Column:
    """Extract distinct terms from text for use as features.

    Terms are lowercase alphanumeric runs. Chinese is written without spaces, so it is
    tokenized into overlapping character bigrams.
    """
    return F.array_distinct(
        F.regexp_extract_all(F.lower(as_column(text)), F.lit(_TERM), 1)
    )


def strip_whitespace(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.regexp_extract(as_column(text), f"(?s)[^{_SPACE}](?:.*[^{_SPACE}])?", 0)


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase text using Unicode rules, independent of the system locale."""
    return F.collate(F.lower(F.collate(as_column(text), "UNICODE")), "UTF8_BINARY")


def tokens(packed: ColumnOrName, separator: str = LIST_SEPARATOR) -> Column:
    """Split a delimited string, preserving whitespace, duplicates and empty tokens."""
    return F.split(as_column(packed), re.escape(separator))


def filled_tokens(packed: ColumnOrName, separator: str = LIST_SEPARATOR) -> Column:
    """Return the non-empty tokens of a delimited string, including duplicates."""
    return F.array_remove(tokens(packed, separator), "")


def labels(packed: ColumnOrName, separator: str = LIST_SEPARATOR) -> Column:
    """Return the distinct non-empty tokens of a delimited string, so that a row counts once per label."""
    return F.array_distinct(filled_tokens(packed, separator))


def leading_token(packed: ColumnOrName, separator: str = LIST_SEPARATOR) -> Column:
    """Return the first token of a delimited string. The token may be empty."""
    return F.substring_index(as_column(packed), separator, 1)


def append_total_key(values: Column) -> Column:
    """Append a null to an array. After explode and groupBy, the null key holds the grand total."""
    return F.array_append(F.coalesce(values, F.array()), None)
