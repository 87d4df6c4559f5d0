"""Film score prediction from genres, countries, directors, decade and popularity."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks import catalog
from reelworks.functions.numbers import bucket
from reelworks.functions.text import labels
from reelworks.models.holdout import Prediction, is_test, is_train, role
from reelworks.operators.joins import join_lookup
from reelworks.operators.lists import unpivot_lists
from reelworks.plans.ratings import has_plausible_score
from reelworks.sources.scratch import materialize

FACETS = ("genres", "countries", "directors", "decade")

# Pseudo-count of films used to smooth each label's target encoding towards the mean score.
PRIOR_FILMS = 10

# Number of training folds. All other films go in one extra fold that does not contribute to the encodings.
NUM_FOLDS = 10

# Just enough regularisation to keep the regression solvable when features are collinear.
_RIDGE_PENALTY = 1e-6


def predict_scores(films: DataFrame) -> Prediction:
    """Compute ``predicted_score`` for every film, and compare the test RMSE with a mean imputation baseline.

    Each facet is target-encoded as how far other training films with the same labels score above the
    mean. A linear regression is then fitted on the encodings and the counts. The labels stay in a table,
    so high-cardinality facets such as directors are supported, and the data is read a fixed number of times.
    """
    # Assign folds by title and year to prevent target leakage when a film is listed under several ids.
    fold = (
        F.when(is_train(), F.pmod(F.xxhash64("title", "year"), NUM_FOLDS))
        .otherwise(NUM_FOLDS)
        .cast("int")
    )
    examples = materialize(
        films.withColumn("role", role(has_plausible_score()))
        .withColumns({"fold": fold, "decade": bucket("year").cast("string")})
        .select(
            "movie_id", "role", "fold", "rating_score", *catalog.COUNT_COLUMNS, *FACETS
        )
    )
    mean = examples.where(is_train()).agg(F.avg("rating_score")).first()[0]
    if mean is None:
        predictions = examples.withColumn("predicted_score", F.lit(0.0))
    else:
        predictions = _fit_and_predict(examples, mean)

    def rmse(estimate: Column) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("rating_score") - estimate, 2)))

    evaluation = predictions.where(is_test()).agg(
        F.count(F.lit(1)).alias("test_films"),
        rmse(F.col("predicted_score")).alias("model_rmse"),
        rmse(F.lit(mean or 0.0)).alias("mean_fill_rmse"),
    )
    return Prediction(
        predictions.select("movie_id", "role", "predicted_score"), evaluation
    )


def _fit_and_predict(examples: DataFrame, mean: float) -> DataFrame:
    popularity_features = {}
    for name in catalog.COUNT_COLUMNS:
        is_known = F.coalesce(F.col(name) >= 0, F.lit(False))
        popularity_features[f"{name}_log"] = F.when(is_known, F.log1p(name)).otherwise(
            0.0
        )
        popularity_features[f"{name}_known"] = is_known.cast("double")

    encodings = _target_encode_facets(examples, mean)
    features = materialize(
        examples.drop(*FACETS)
        .withColumns(popularity_features)
        .join(encodings, "movie_id")
    )
    assembled = VectorAssembler(
        inputCols=[*FACETS, *popularity_features], outputCol="features"
    ).transform(features)
    model = LinearRegression(
        labelCol="rating_score", solver="normal", regParam=_RIDGE_PENALTY
    ).fit(assembled.where(is_train()))
    low, high = catalog.VALID_RANGES["rating_score"]
    clipped_score = F.least(
        F.greatest("prediction", F.lit(float(low))), F.lit(float(high))
    )
    return model.transform(assembled).withColumn("predicted_score", clipped_score)


def _target_encode_facets(examples: DataFrame, mean: float) -> DataFrame:
    """Return the mean target encoding of the labels for each film and facet.

    Training films use out-of-fold encodings. Leave-one-out encoding would leak the target: among films
    with the same label, the encoding decreases as the film's own score increases.
    """
    residuals = examples.withColumn(
        "surplus", F.when(is_train(), F.col("rating_score") - mean)
    )
    film_labels = unpivot_lists(residuals, ["movie_id", "fold", "surplus"], FACETS)
    film_labels = film_labels.withColumn("label", F.explode(labels("packed")))

    def encode_out_of_fold(held_out_fold: int) -> Column:
        residual = F.when(F.col("fold") != held_out_fold, F.col("surplus"))
        return F.coalesce(F.sum(residual), F.lit(0.0)) / (
            F.count(residual) + PRIOR_FILMS
        )

    label_keys = ["column_name", "label"]
    encodings = film_labels.groupBy(*label_keys).agg(
        F.array(*map(encode_out_of_fold, range(NUM_FOLDS + 1))).alias("records")
    )
    facet_means = [
        F.avg(F.when(F.col("column_name") == name, F.get("records", "fold"))).alias(
            name
        )
        for name in FACETS
    ]
    return (
        join_lookup(film_labels, materialize(encodings), label_keys)
        .groupBy("movie_id")
        .agg(*facet_means)
        .fillna(0)
    )
