"""Queries that write, export and update the catalog, and return the stored results."""

from pyspark.sql import DataFrame, SparkSession

from reelworks.jobs import history, publishing
from reelworks.jobs.merging import StoredCatalog
from reelworks.plans import monitoring, updates
from reelworks.queries.inputs import (
    load_cleaned_films,
    load_raw_records,
    load_usable_films,
)
from reelworks.sources.scratch import new_scratch_path
from reelworks.sources.tables import read_table, table_path


def publish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned catalog partitioned by decade and return control totals for the written table."""
    return publishing.describe_decades(
        publishing.publish(
            load_cleaned_films(spark, data_dir), new_scratch_path(spark, "published")
        )
    )


def export_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned catalog to CSV and return the data read back from the files."""
    return publishing.export_csv(
        load_cleaned_films(spark, data_dir), new_scratch_path(spark, "export")
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records dropped by cleaning and return them with their rejection reasons."""
    return publishing.quarantine(
        load_raw_records(spark, data_dir), new_scratch_path(spark, "quarantine")
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the catalog from the export, upsert the movie updates and return the merged catalog."""
    stored_catalog = StoredCatalog(spark, new_scratch_path(spark, "catalog"))
    stored_catalog.start_with(load_usable_films(spark, data_dir))
    stored_catalog.merge(read_table(spark, data_dir, "movie_updates"))
    return stored_catalog.films.read().drop("fetched_at")


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies added or changed by the updates."""
    latest_updates = updates.get_latest_updates(
        read_table(spark, data_dir, "movie_updates")
    )
    return updates.catalog_changes(load_usable_films(spark, data_dir), latest_updates)


def catalog_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full version history of each movie and return genre statistics as of each delivery."""
    source_paths = table_path(data_dir, "movies_raw"), table_path(
        data_dir, "movie_updates"
    )
    return history.run(
        spark, *source_paths, new_scratch_path(spark, "history")
    ).genre_figures.read()


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each movie's score, derived from the updates."""
    return updates.score_history(read_table(spark, data_dir, "movie_updates"))


def trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies per day by growth in rating count, derived from the updates."""
    return monitoring.trending_movies(read_table(spark, data_dir, "movie_updates"))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in years, scores and counts between each daily delivery and the catalog."""
    return monitoring.delivery_drift(
        load_usable_films(spark, data_dir), read_table(spark, data_dir, "movie_updates")
    )
