"""Train/test splitting of films for model evaluation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEST_EVERY = 5


@dataclass(frozen=True)
class Prediction:
    """A prediction and ``role`` for each of the ``films``, and a one-row ``evaluation`` on the test set."""

    films: DataFrame
    evaluation: DataFrame


def role(has_label: Column) -> Column:
    """Assign a split: ``missing`` if unlabelled, otherwise ``test`` for every fifth id and ``train`` for the rest.

    The train/test split depends only on the id, so it stays stable as the catalogue grows.
    """
    return F.when(
        has_label,
        F.when(F.col("movie_id") % TEST_EVERY == 0, "test").otherwise("train"),
    ).otherwise("missing")


def is_train() -> Column:
    return F.col("role") == "train"


def is_test() -> Column:
    return F.col("role") == "test"
