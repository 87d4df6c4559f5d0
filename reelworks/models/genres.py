"""Primary genre prediction from film synopses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.functions.text import leading_token, terms
from reelworks.models.holdout import Prediction, is_test, is_train, role
from reelworks.operators.joins import join_lookup
from reelworks.sources.scratch import materialize

# Feature selection thresholds for term-genre co-occurrence: the film count, its share of the term's films,
# and its lift and z-score relative to the count expected by chance.
MIN_SHARED_FILMS = 2
MIN_SHARE = 0.1
MIN_LIFT = 1.5
MIN_DEVIATIONS = 3

# Pseudo-count of films used to smooth each term's genre distribution towards the priors.
PRIOR_FILMS = 5


def predict_genres(films: DataFrame) -> Prediction:
    """Compute ``predicted_genre`` for every film with a synopsis, and evaluate against a majority-class baseline.

    The model is naive Bayes over the terms that pass feature selection. It is a table of term, genre
    and weight that is applied by a join, so neither the vocabulary nor the genres need to fit in memory,
    and a term that occurs in every film adds no rows.
    """
    label = F.trim(leading_token("genres"))
    examples = materialize(
        films.where(F.col("summary").isNotNull()).select(
            "movie_id",
            role(label != "").alias("role"),
            label.alias("label"),
            terms("summary").alias("terms"),
        )
    )
    train_df = examples.where(is_train()).select(F.col("label").alias("genre"), "terms")
    train_count = train_df.agg(F.count(F.lit(1))).scalar()
    priors = materialize(
        train_df.groupBy("genre").agg((F.count(F.lit(1)) / train_count).alias("prior"))
    )
    majority_genre, majority_prior = priors.orderBy(
        F.desc("prior"), "genre"
    ).first() or (None, 0.5)

    # Override the majority genre only when a genre's posterior log odds exceed the majority's prior log odds.
    top_genres = (
        join_lookup(
            examples.select("movie_id", F.explode("terms").alias("term")),
            _compute_term_weights(train_df, priors),
            ["term"],
        )
        .groupBy("movie_id", "genre")
        .agg(F.round(F.sum("weight") + _log_odds(F.max("prior")), 9).alias("odds"))
        .where(F.col("odds") > _log_odds(F.lit(majority_prior)))
        .groupBy("movie_id")
        .agg(F.min_by("genre", F.struct(-F.col("odds"), "genre")).alias("genre"))
    )
    predictions = materialize(
        examples.drop("terms")
        .join(top_genres, "movie_id", "left")
        .withColumn("predicted_genre", F.coalesce("genre", F.lit(majority_genre)))
    )
    evaluation = predictions.where(is_test()).agg(
        F.count(F.lit(1)).alias("test_films"),
        F.avg((F.col("label") == F.col("predicted_genre")).cast("int")).alias(
            "model_accuracy"
        ),
        F.avg((F.col("label") == F.lit(majority_genre)).cast("int")).alias(
            "commonest_accuracy"
        ),
    )
    return Prediction(
        predictions.select("movie_id", "role", "predicted_genre"), evaluation
    )


def _compute_term_weights(train_df: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute the increase in log odds over the prior for each predictive term-genre pair."""
    counts = materialize(
        train_df.select("genre", F.explode("terms").alias("term"))
        .groupBy("term", "genre")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    pair_count = F.col("shared")
    term_count = F.col("films")
    prior = F.col("prior")
    candidates = join_lookup(
        counts.where(pair_count >= MIN_SHARED_FILMS),
        counts.groupBy("term").agg(F.sum("shared").alias("films")),
        ["term"],
    )
    expected = term_count * prior
    is_predictive = (
        (pair_count >= MIN_SHARE * term_count)
        & (pair_count >= MIN_LIFT * expected)
        & (pair_count - expected >= MIN_DEVIATIONS * F.sqrt(expected * (1 - prior)))
    )
    weight = _log_odds(
        (pair_count + PRIOR_FILMS * prior) / (term_count + PRIOR_FILMS)
    ) - _log_odds(prior)
    predictive_terms = join_lookup(candidates, priors, ["genre"]).where(is_predictive)
    return materialize(
        predictive_terms.select("term", "genre", "prior", weight.alias("weight"))
    )


def _log_odds(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)
