"""Word count queries."""

from pyspark.sql import DataFrame, SparkSession

from reelworks.jobs import word_count
from reelworks.operators import words
from reelworks.plans import vocabulary
from reelworks.queries.inputs import load_analysis_films
from reelworks.sources.tables import read_table, repartition_if_small


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted word counts for ``text_lines``."""
    return word_count.run(spark, read_table(spark, data_dir, "text_lines"))


def frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters in ``text_lines`` (0.1% frequency threshold) without counting every distinct word."""
    return words.frequent_words(read_table(spark, data_dir, "text_lines"), "line_text")


def top_words_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words per language in ``documents``."""
    return vocabulary.top_words_by_language(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )


def genre_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most distinctive synopsis words per genre."""
    return vocabulary.genre_keywords(load_analysis_films(spark, data_dir))
