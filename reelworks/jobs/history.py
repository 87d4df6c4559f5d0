"""Store the catalogue's version history for point-in-time queries."""

import datetime
import posixpath

from pyspark.sql import DataFrame, SparkSession

from reelworks.plans import history, preparation
from reelworks.sources.scratch import scratch_scope
from reelworks.sources.stored import StoredTable
from reelworks.sources.tables import read_export, read_parquet


class CatalogHistory:
    """The ``versions``, ``deliveries`` and ``genre_figures`` tables under ``path``.

    Versions are partitioned by ``valid_from``, so point-in-time reads prune later partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.versions = StoredTable(spark, posixpath.join(path, "versions"))
        self.deliveries = StoredTable(spark, posixpath.join(path, "deliveries"))
        self.genre_figures = StoredTable(spark, posixpath.join(path, "genre_figures"))

    def rebuild(self, films: DataFrame, raw_updates: DataFrame) -> None:
        """Rebuild the history from the initial ``films`` and all updates. Safe to rerun if interrupted."""
        with scratch_scope(films.sparkSession):
            initial_df, updates_df = history.film_versions(films, raw_updates)
            # All initial versions go to one partition directory, so only the updates need rebalancing by date.
            version_dfs = [initial_df, updates_df.hint("rebalance", "valid_from")]
            self.versions.replace_in_parts(version_dfs, partition_by=["valid_from"])
            self.deliveries.replace(raw_updates.select("delivered_on").distinct())
            self.genre_figures.replace(
                history.genre_history(self.versions.read(), self.deliveries.read())
            )

    def as_of(self, as_of_date: datetime.date) -> DataFrame:
        """Return a full catalogue snapshot reflecting updates delivered on or before ``as_of_date``."""
        return history.catalog_as_of(self.versions.read(), as_of_date)


def run(
    spark: SparkSession, export_path: str, updates_path: str, output: str
) -> CatalogHistory:
    """Build the catalogue history from ``export_path`` and ``updates_path``, and write it to ``output``."""
    catalog_history = CatalogHistory(spark, output)
    films = preparation.usable_films(
        preparation.cast_numeric_columns(read_export(spark, export_path))
    )
    catalog_history.rebuild(films, read_parquet(spark, updates_path, "movie_updates"))
    return catalog_history
