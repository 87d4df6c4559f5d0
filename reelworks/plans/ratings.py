"""Rating statistics for films, genres and directors. Each film counts once per label."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelworks import catalog
from reelworks.functions.columns import is_in_range
from reelworks.functions.numbers import bucket
from reelworks.functions.text import leading_token
from reelworks.operators import cleaning, sketches
from reelworks.operators.aggregates import rank_correlation
from reelworks.operators.effects import fit_additive_effects
from reelworks.operators.joins import join_lookup
from reelworks.operators.lists import explode_labels
from reelworks.operators.ranking import top_k
from reelworks.operators.sequences import add_row_numbers
from reelworks.plans.reports import MIN_FILMS, ranking_order
from reelworks.sources.scratch import materialize


def has_plausible_score() -> Column:
    """Check whether a film's score is within the valid range of 0 to 10."""
    return is_in_range("rating_score", *catalog.VALID_RANGES["rating_score"])


def director_stats(films: DataFrame) -> DataFrame:
    """Compute each director's film count, mean score, total rating count, first and last year, and top film."""
    ranking_key = F.struct(
        "rating_score", "rating_count", -F.col("movie_id").cast("long")
    )
    return (
        explode_labels(films, "directors", "director")
        .groupBy("director")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.avg("rating_score").alias("avg_rating"),
            F.coalesce(F.sum("rating_count"), F.lit(0)).alias("total_rating_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.max_by("movie_id", ranking_key).alias("best_movie_id"),
        )
    )


def genre_standing(films: DataFrame) -> DataFrame:
    """Return each film's ``rank`` per genre, and the fraction of the genre that scores lower as ``better_than``."""
    entries = explode_labels(films, "genres", "genre").select(
        "genre", "movie_id", "rating_score", "rating_count"
    )
    ranked = add_row_numbers(entries, ranking_order(), ["genre"], "rank")
    # The maximum rank among tied scores is the number of films with that score or higher.
    score_ranks = ranked.groupBy("genre", "rating_score").agg(
        F.max("rank").alias("at_least_as_good")
    )
    genre_sizes = score_ranks.groupBy("genre").agg(
        F.max("at_least_as_good").alias("films")
    )
    percentile_ranks = join_lookup(score_ranks, genre_sizes, ["genre"]).select(
        "genre",
        "rating_score",
        ((F.col("films") - F.col("at_least_as_good")) / F.col("films")).alias(
            "better_than"
        ),
    )
    return join_lookup(
        ranked, materialize(percentile_ranks), ["genre", "rating_score"]
    ).drop("rating_count")


def weighted_top_movies(films: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` films by Bayesian average, with the median rating count as the prior weight.

    Scores with few ratings shrink towards the catalogue mean, while those with many barely change.
    """
    rated = films.where(has_plausible_score() & (F.col("rating_count") > 0))
    rated = materialize(
        rated.select("movie_id", "title", "rating_score", "rating_count")
    )
    prior = cleaning.compute_fill_values(
        rated, mean=["rating_score"], median=["rating_count"]
    )
    prior_score = prior["rating_score"]
    prior_votes = prior["rating_count"]
    votes = F.col("rating_count").cast("double")
    weighted_score = (votes * F.col("rating_score") + prior_votes * prior_score) / (
        votes + prior_votes
    )
    ranked = top_k(
        rated.withColumn("weighted_score", weighted_score),
        [F.desc("weighted_score"), "movie_id"],
        k,
        "rank",
    )
    return ranked.select("rank", *rated.columns, "weighted_score")


def rating_histogram(films: DataFrame) -> DataFrame:
    """Count each genre's films per half-point score bucket, with the cumulative share at or below that bucket."""
    buckets = (
        explode_labels(films.where(has_plausible_score()), "genres", "genre")
        .groupBy(
            "genre", F.floor(F.col("rating_score") * 2).cast("int").alias("half_points")
        )
        .agg(F.count(F.lit(1)).alias("movie_count"))
    )
    # Window partitions stay small: a genre has at most 21 buckets.
    genre_window = Window.partitionBy("genre")
    cumulative_count = F.sum("movie_count").over(genre_window.orderBy("half_points"))
    return buckets.withColumn(
        "cumulative_share", cumulative_count / F.sum("movie_count").over(genre_window)
    )


def genre_medians(films: DataFrame) -> DataFrame:
    """Approximate each genre's median score and median rating count, with a rank error of at most 1%."""
    measures = {
        "movie_count": sketches.count(F.col("genre")),
        "median_rating": sketches.quantile(F.col("rating_score"), 0.5),
        "median_rating_count": sketches.quantile(F.col("rating_count"), 0.5),
    }
    medians = sketches.aggregate_in_stages(
        explode_labels(films, "genres", "genre"), ["genre"], measures
    )
    return medians.withColumn(
        "median_rating_count", F.col("median_rating_count").cast("int")
    )


def popularity_correlation(films: DataFrame, min_count: int = MIN_FILMS) -> DataFrame:
    """Compute the Spearman correlation between score and rating count within each genre."""
    entries = explode_labels(
        films.where(F.col("rating_count").isNotNull()), "genres", "genre"
    )
    correlations = rank_correlation(entries, ["genre"], "rating_score", "rating_count")
    return correlations.withColumnRenamed("row_count", "movie_count").where(
        F.col("movie_count") >= min_count
    )


def adjusted_ratings(films: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Estimate a score per decade and first-listed genre, country and director, controlling for the other three.

    A simple mean confounds a country's effect with its genre mix, so all four factors are fitted jointly.
    The regularization ``penalty`` shrinks levels with few films towards the baseline score.
    """
    factors = {
        "genre": leading_token("genres"),
        "country": leading_token("countries"),
        "director": F.coalesce(leading_token("directors"), F.lit("")),
        "decade": bucket("year").cast("string"),
    }
    with_factors = films.where(has_plausible_score()).withColumns(factors)
    return fit_additive_effects(
        with_factors, list(factors), "rating_score", penalty
    ).select(
        "factor",
        "level",
        F.col("row_count").alias("movie_count"),
        (F.col("constant") + F.col("effect")).alias("adjusted_rating"),
    )
