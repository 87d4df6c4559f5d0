"""Reporting queries over the complete movie records in the catalog export."""

from pyspark.sql import DataFrame, SparkSession

from reelworks.plans import associations, preparation, ratings, reports, trends
from reelworks.queries.inputs import load_analysis_films

GENRES_ABOVE_THEIR_DECADE_SQL = """
SELECT decade, genre, movie_count, avg_rating, avg_rating - decade_rating AS margin
FROM (
    SELECT decade, genre, count(*) AS movie_count, avg(rating_score) AS avg_rating
    FROM (
        SELECT CAST(floor(year / 10) AS BIGINT) * 10 AS decade, split_part(genres, '/', 1) AS genre, rating_score
        FROM movies
    ) AS leading_genres
    WHERE genre <> ''
    GROUP BY decade, genre
    HAVING count(*) >= 5
) AS genre_decades
JOIN (
    SELECT CAST(floor(year / 10) AS BIGINT) * 10 AS decade, avg(rating_score) AS decade_rating
    FROM movies
    GROUP BY 1
) AS decades USING (decade)
WHERE round(avg_rating - decade_rating, 8) > 0
"""


def analysis_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total movie count and the five movies with the lowest IDs."""
    return reports.overview(load_analysis_films(spark, data_dir))


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 largest genres with their mean score and mean rating count."""
    return reports.genre_stats(load_analysis_films(spark, data_dir))


def most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies by rating count."""
    return reports.most_rated(load_analysis_films(spark, data_dir))


def decade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count, mean score and mean rating count per decade."""
    return reports.decade_trend(load_analysis_films(spark, data_dir))


def country_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-rated movies per country."""
    return reports.country_top_movies(load_analysis_films(spark, data_dir))


def genre_longlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 highest-rated movies per genre."""
    return reports.genre_longlists(load_analysis_films(spark, data_dir))


def country_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent country-genre pairs."""
    return reports.country_genre_stats(load_analysis_films(spark, data_dir))


def country_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all country-genre pairs that occur at least 20 times."""
    return reports.country_genre_pairs(load_analysis_films(spark, data_dir))


def ad_hoc_sql(
    spark: SparkSession, data_dir: str, statement: str = GENRES_ABOVE_THEIR_DECADE_SQL
) -> DataFrame:
    """Run ``statement`` against the ``movies`` view. The default finds genres rated above their decade's mean."""
    return preparation.run_sql(load_analysis_films(spark, data_dir), statement)


def genre_decade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count, share and score for each genre by decade."""
    return trends.genre_decade_trend(load_analysis_films(spark, data_dir))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count and mean score per year, with a moving average and a cumulative count."""
    return trends.yearly_trend(load_analysis_films(spark, data_dir))


def catalog_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count and mean score by country, genre and decade, including all subtotals."""
    return associations.catalog_cube(load_analysis_films(spark, data_dir))


def country_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genres overrepresented in each country relative to the whole catalog."""
    return associations.country_genre_affinity(load_analysis_films(spark, data_dir))


def cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of co-occurring genres and pairs of co-producing countries."""
    return associations.cooccurrence_pairs(load_analysis_films(spark, data_dir))


def coproduction_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's centrality in the co-production graph."""
    return associations.coproduction_centrality(load_analysis_films(spark, data_dir))


def director_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count, score, rating count, active years and highest-rated movie per director."""
    return ratings.director_stats(load_analysis_films(spark, data_dir))


def genre_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every movie within each of its genres."""
    return ratings.genre_standing(load_analysis_films(spark, data_dir))


def weighted_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies by weighted score, shrinking scores with few ratings toward the mean."""
    return ratings.weighted_top_movies(load_analysis_films(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of scores per genre, using 0.5-point bins."""
    return ratings.rating_histogram(load_analysis_films(spark, data_dir))


def approx_genre_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median score and median rating count per genre."""
    return ratings.genre_medians(load_analysis_films(spark, data_dir))


def popularity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between rating count and score within each genre."""
    return ratings.popularity_correlation(load_analysis_films(spark, data_dir))


def adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score of each genre, country, director and decade, controlling for the other factors."""
    return ratings.adjusted_ratings(load_analysis_films(spark, data_dir))
