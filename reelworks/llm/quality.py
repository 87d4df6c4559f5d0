"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989).

Good and bad documents are each modelled as a Gaussian over their text statistics. Prose is homogeneous
while low-quality text varies widely, so the covariances differ and the decision boundary curves around
the good class. Each covariance is shrunk towards the pooled covariance and then towards a spherical one,
which keeps it invertible when labels are scarce or a feature is constant.

Text is read once, by :func:`with_text_statistics`. Training and scoring need only those few features per
document, so the join with the labels shuffles no text, and all labelled rows are used.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.llm.frames import text_or_empty, row_struct
from reelworks.llm.matrices import (
    as_lists,
    as_matrix,
    mean_and_covariance,
    compute_moments,
    sum_over_batches,
)
from reelworks.llm.text_statistics import STATISTICS, transformed_statistics
from reelworks.llm.words import slice_text_batches
from reelworks.operators.joins import join_lookup

DEFAULT_THRESHOLD = 0.3

_CLASSES = (0, 1)
_NUM_FEATURES = len(STATISTICS)
# A feature whose variance across all labelled documents is below this is treated as constant.
_MIN_VARIANCE = 1e-9


@dataclass(frozen=True)
class Shrinkage:
    """Weights from 0 to 1 for shrinking a class covariance towards the ``pooled`` and spherical (``sphere``) targets.

    With too little pooling, the good class is so narrow that it excludes short good texts, whose ratios are noisy.
    """

    pooled: float = 0.8
    sphere: float = 0.05

    def __post_init__(self):
        if not (0 <= self.pooled <= 1 and 0 < self.sphere <= 1):
            raise ValueError(f"invalid shrinkage: {self}")


@dataclass(frozen=True)
class ClassDensity:
    """A class's ``prior`` and Gaussian distribution, with the lower Cholesky ``factor`` of its covariance."""

    prior: float
    mean: np.ndarray
    factor: np.ndarray

    def log_weight(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to an additive constant shared by all classes."""
        # Forward substitution whitens each row, so its squared norm is the squared Mahalanobis distance.
        whitened = (features - self.mean).T.copy()
        for i, row in enumerate(self.factor):
            whitened[i] = (whitened[i] - row[:i] @ whitened[:i]) / row[i]
        return (
            np.log(self.prior)
            - np.log(self.factor.diagonal()).sum()
            - np.square(whitened).sum(axis=0) / 2
        )


@dataclass(frozen=True)
class Discriminant:
    bad: ClassDensity
    good: ClassDensity

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of ``features``."""
        return np.exp(
            -np.logaddexp(
                0, self.bad.log_weight(features) - self.good.log_weight(features)
            )
        )


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace a ``statistics`` column computed from each document's full text.

    Null text is treated as empty, and all statistics of empty text are 0. Every row is processed, including
    duplicates. A very long text needs about thirty times its size in memory.
    """

    @F.arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        return as_lists(
            np.concatenate([transformed_statistics(batch["text"]) for batch in batches])
        )

    return docs.withColumn(
        "statistics", compute_statistics(F.make_valid_utf8(text_or_empty()))
    )


def fit_discriminant(
    features_df: DataFrame, labels: DataFrame, shrinkage: Shrinkage = Shrinkage()
) -> Discriminant:
    """Fit on the ``statistics`` of the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Null ids and other label values are ignored. Labels are deduplicated, an id with both labels counts for both
    classes, and documents that share an id count separately. If either class is missing, all documents get
    the same score: the add-one smoothed fraction of good labels, which is 0.5 when there are no labels.
    """
    valid_labels = labels.select("doc_id", "quality").where(
        F.col("doc_id").isNotNull() & F.col("quality").isin(*_CLASSES)
    )
    labelled = join_lookup(
        features_df.select("doc_id", "statistics"), valid_labels.distinct(), ["doc_id"]
    )

    def compute_class_moments(batch: pa.RecordBatch) -> np.ndarray:
        features = as_matrix(batch["statistics"], _NUM_FEATURES)
        classes = batch["quality"].to_numpy()
        return np.stack(
            [compute_moments(features[classes == label]) for label in _CLASSES]
        )

    return _build_discriminant(
        sum_over_batches(
            labelled,
            compute_class_moments,
            (len(_CLASSES), _NUM_FEATURES + 1, _NUM_FEATURES + 1),
        ),
        shrinkage,
    )


def score_quality(
    features_df: DataFrame,
    discriminant: Discriminant,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``predicted`` label, which is 1 if the score is at least ``threshold``.

    Existing columns with these names are replaced. Scores depend only on ``statistics``. Empty input yields empty output.
    """

    @F.arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(discriminant.scores(as_matrix(statistics, _NUM_FEATURES)))

    scored = features_df.select(
        row_struct(features_df, ["score", "predicted"]),
        score("statistics").alias("score"),
    )
    return scored.select(
        "row.*", "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def _build_discriminant(moments: np.ndarray, shrinkage: Shrinkage) -> Discriminant:
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + len(counts))
    if not counts.all():
        return Discriminant(
            *(
                ClassDensity(prior, np.zeros(_NUM_FEATURES), np.identity(_NUM_FEATURES))
                for prior in priors
            )
        )
    means, covariances = zip(*map(mean_and_covariance, moments), strict=True)
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    # Scale the spherical target by each feature's overall variance to make the shrinkage scale-invariant.
    variances = mean_and_covariance(moments.sum(axis=0))[1].diagonal()
    variances = np.where(variances > _MIN_VARIANCE, variances, 1.0)

    def build_density(
        prior: float, mean: np.ndarray, class_cov: np.ndarray
    ) -> ClassDensity:
        blended_cov = (1 - shrinkage.pooled) * class_cov + shrinkage.pooled * pooled_cov
        spherical_cov = max(
            np.mean(blended_cov.diagonal() / variances), 1 / counts.sum()
        ) * np.diag(variances)
        covariance = (
            1 - shrinkage.sphere
        ) * blended_cov + shrinkage.sphere * spherical_cov
        return ClassDensity(prior, mean, np.linalg.cholesky(covariance))

    return Discriminant(*map(build_density, priors, means, covariances))
