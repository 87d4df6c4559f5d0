"""Word counts over lines, documents and synopses. Case and punctuation are preserved."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelworks.functions.text import labels, append_total_key, words
from reelworks.operators.ranking import top_per_group
from reelworks.operators.words import count_words, count_words_and_documents
from reelworks.plans.reports import MIN_FILMS


def sorted_word_counts(lines: DataFrame, column: str = "line_text") -> DataFrame:
    """Return word counts sorted by word in code-point order."""
    return count_words(lines, column).orderBy("word")


def top_words_by_language(documents: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` most frequent words per language, with their document frequency."""
    counts = count_words_and_documents(documents, "text", ["lang"])
    top_words = top_per_group(counts, ["lang"], [F.desc("word_count"), "word"], n)
    return top_words.select("lang", "rank", "word", "word_count", "doc_count")


def genre_keywords(
    movies: DataFrame, n: int = 10, min_count: int = MIN_FILMS
) -> DataFrame:
    """Return the ``n`` most distinctive synopsis words per genre.

    ``genre_share`` is the fraction of movies containing a word that belong to the genre. A word must appear in
    at least ``min_count`` movies of the genre; otherwise any word that occurs once would get a perfect score.
    """
    counts = (
        movies.select(append_total_key(labels("genres")).alias("genres"), "summary")
        .select("genres", F.explode(F.array_distinct(words("summary"))).alias("word"))
        .select(F.explode("genres").alias("genre"), "word")
        .groupBy("genre", "word")
        .agg(F.count(F.lit(1)).alias("movie_count"))
        .where(F.col("movie_count") >= min_count)
    )
    # The max count per word is its total row. Each window partition holds only one row per genre.
    total_movie_count = F.max("movie_count").over(Window.partitionBy("word"))
    shares = counts.withColumn(
        "genre_share", F.col("movie_count") / total_movie_count
    ).where(F.col("genre").isNotNull())
    top_words = top_per_group(
        shares, ["genre"], [F.desc("genre_share"), F.desc("movie_count"), "word"], n
    )
    return top_words.select("genre", "rank", "word", "movie_count", "genre_share")
