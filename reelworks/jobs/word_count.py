"""Count word frequencies in a text corpus."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from reelworks.plans.vocabulary import sorted_word_counts
from reelworks.sources.tables import from_lines, is_parquet


def run(
    spark: SparkSession,
    source: DataFrame | str | Iterable[str | None],
    column: str = "line_text",
) -> DataFrame:
    """Return the word counts for ``source``, sorted by word in code-point order.

    ``source`` is a DataFrame with the text in ``column``, an iterable of lines, or a path. A ``*.parquet``
    path is read as a table with that column; any other path is read as plain text files.
    """
    if isinstance(source, DataFrame):
        lines = source
    elif not isinstance(source, str):
        lines = from_lines(spark, source, column)
    elif is_parquet(source):
        lines = spark.read.schema(f"`{column}` STRING").parquet(source)
    else:
        lines = spark.read.text(source).toDF(column)
    return sorted_word_counts(lines, column)
