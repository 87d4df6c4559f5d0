"""Clustering of films into segments by year, score and popularity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks import catalog
from reelworks.functions.columns import is_in_range
from reelworks.sources.scratch import materialize

# k-means has converged once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.02
_MAX_ITERATIONS = 50


def segment_films(films: DataFrame, num_segments: int = 8, seed: int = 1) -> DataFrame:
    """Assign a k-means ``segment`` to each film whose year, score and counts are all within their valid ranges.

    Counts are log-transformed and every feature is standardised, so that none dominates the distance.
    """
    for name, bounds in catalog.VALID_RANGES.items():
        films = films.where(is_in_range(name, *bounds))
    feature_cols = {
        name: F.log1p(name) if name in catalog.COUNT_COLUMNS else F.col(name)
        for name in catalog.MEASURES
    }
    features = materialize(
        films.withColumns(feature_cols).select("movie_id", *feature_cols)
    )

    stats = features.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in feature_cols]
    ).first()
    if not any(stddev for _, stddev in stats):
        return features.select("movie_id", F.lit(0).alias("segment"))
    standardised = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(feature_cols, stats, strict=True)
    ]
    features = features.select(
        "movie_id", array_to_vector(F.array(*standardised)).alias("features")
    )
    model = KMeans(
        k=num_segments,
        seed=seed,
        tol=_CONVERGENCE_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        predictionCol="segment",
    ).fit(features)
    return model.transform(features).drop("features")
