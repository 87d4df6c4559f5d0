"""Incrementally maintain each film's most similar films as the catalogue changes.

Weights depend on feature rarity, so every new film would slightly shift all weights and therefore all
similarities. To avoid this, a feature's weight is frozen until the next full rebuild. Given those weights,
each update is exact, and the number of comparisons scales with the number of changed films.
"""

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.functions.columns import row_hash
from reelworks.models import similarity
from reelworks.operators.joins import anti_join
from reelworks.sources.scratch import materialize, shuffle_cleanup, scratch_scope
from reelworks.sources.stored import StoredTable


class SimilarFilms:
    """Manage the ``weights`` and ``films`` tables under ``path``.

    Each film's row holds both its ``neighbours`` and a ``digest`` of its input columns, so they update atomically.
    Each table records the version of the weights in its metadata. To recover from an interrupted update, rerun it.
    """

    def __init__(self, spark: SparkSession, path: str, k: int = 5):
        self.weights = StoredTable(spark, posixpath.join(path, "weights"))
        self.films = StoredTable(spark, posixpath.join(path, "films"))
        self._k = k

    def read(self) -> DataFrame:
        """Return each film's neighbours, with the schema of :func:`reelworks.models.similarity.similar_movies`."""
        return self.films.read().select("movie_id", F.inline("neighbours"))

    def update(self, films: DataFrame, reweigh: bool = False) -> None:
        """Apply the inserts, updates and deletes in ``films``, a full catalogue snapshot with one row per id.

        Runs a full rebuild with new weights on the first update, when ``reweigh`` is set, or when k has changed.
        """
        tracked_df = films.select("movie_id", "rating_count", *similarity.FACET_WEIGHTS)
        with scratch_scope(films.sparkSession), shuffle_cleanup(films.sparkSession):
            films = materialize(tracked_df.withColumn("digest", row_hash(tracked_df)))
            if self._can_refresh() and not reweigh:
                self._refresh(films)
            else:
                self._rebuild(films)

    def _can_refresh(self) -> bool:
        return (
            self.films.exists()
            and self.weights.exists()
            and self.films.notes == self._notes()
        )

    def _notes(self) -> dict:
        return self.weights.notes | {"k": self._k}

    def _rebuild(self, films: DataFrame) -> None:
        features = similarity.weighted_features(films)
        self.weights.replace(
            _distinct_weights(features), notes={"weighing": uuid.uuid4().hex}
        )
        self._store(films, similarity.find_neighbours(features, self._k))

    def _refresh(self, films: DataFrame) -> None:
        joined = films.join(
            self.films.read().selectExpr("movie_id", "digest AS stored"),
            "movie_id",
            "full",
        )
        changed_ids = materialize(
            joined.where("digest IS DISTINCT FROM stored").select("movie_id")
        )
        if changed_ids.isEmpty():
            return
        frozen_weights = self.weights.read()
        features = similarity.weighted_features(films, frozen_weights)
        self.weights.add(
            _distinct_weights(
                anti_join(
                    features.join(changed_ids, "movie_id"), frozen_weights, ["feature"]
                )
            )
        )
        self._store(
            films,
            similarity.refresh_neighbours(features, self.read(), changed_ids, self._k),
        )

    def _store(self, films: DataFrame, neighbours: DataFrame) -> None:
        sorted_neighbours = F.sort_array(
            F.collect_list(F.struct("rank", "similar_movie_id", "similarity"))
        )
        neighbour_lists = neighbours.groupBy("movie_id").agg(
            sorted_neighbours.alias("neighbours")
        )
        self.films.replace(
            films.select("movie_id", "digest").join(
                neighbour_lists, "movie_id", "left"
            ),
            notes=self._notes(),
        )


def _distinct_weights(features: DataFrame) -> DataFrame:
    return features.select("feature", "weight").distinct()
